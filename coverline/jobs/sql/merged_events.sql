-- uses: bronze_events
FROM feed_events ANTI JOIN bronze_events USING (sport, id)
UNION ALL BY NAME
FROM bronze_events
