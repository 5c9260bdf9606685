-- uses: silver_events_lookup
FROM silver_events_lookup
