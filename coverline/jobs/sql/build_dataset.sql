-- uses: ingest_sports, ingest_participants, load_team_lookup
-- uses: bronze_scores, bronze_events, bronze_odds
WITH team_scores AS (FROM bronze_scores),
    feed_events AS (FROM bronze_events),
    odds_quotes AS (FROM bronze_odds)
SELECT table_name, sport, count(*) AS row_count
FROM (
    SELECT 'bronze_sports' AS table_name, sport FROM ingest_sports
    UNION ALL SELECT 'bronze_participants', sport FROM ingest_participants
    UNION ALL SELECT 'silver_teams', sport FROM load_team_lookup
    UNION ALL SELECT 'bronze_scores', sport FROM bronze_scores
    UNION ALL SELECT 'bronze_events', sport FROM bronze_events
    UNION ALL SELECT 'bronze_odds', sport FROM bronze_odds
    UNION ALL SELECT 'silver_events_lookup', sport FROM (${silver_events_lookup})
    UNION ALL SELECT 'silver_event_scores', sport FROM (${silver_event_scores})
    UNION ALL SELECT 'silver_event_odds', sport FROM (${silver_event_odds})
)
GROUP BY ALL
