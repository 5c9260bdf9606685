-- uses: appended_odds
WITH odds_quotes AS (FROM appended_odds)
FROM (${silver_event_odds})
JOIN (
    SELECT sport, event_id, if(count(DISTINCT origin) = 2, 'updated', min(origin)) AS origin
    FROM appended_odds
    GROUP BY sport, event_id
) USING (sport, event_id)
