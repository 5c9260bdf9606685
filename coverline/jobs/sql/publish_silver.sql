-- uses: silver_events_lookup, silver_event_scores, silver_event_odds
SELECT table_name, 'v1' AS data_version, 'built' AS action, row_count
FROM (
    SELECT 'silver_events_lookup' AS table_name, count(*) AS row_count FROM silver_events_lookup
    UNION ALL SELECT 'silver_event_scores', count(*) FROM silver_event_scores
    UNION ALL SELECT 'silver_event_odds', count(*) FROM silver_event_odds
)
