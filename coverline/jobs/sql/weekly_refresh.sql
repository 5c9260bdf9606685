-- uses: upsert_scores, merged_events, merged_odds
WITH team_scores AS (FROM upsert_scores),
    feed_events AS (FROM merged_events),
    odds_quotes AS (FROM merged_odds)
FROM (${team_games})
