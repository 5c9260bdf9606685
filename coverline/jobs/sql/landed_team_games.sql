-- uses: bronze_scores, bronze_events, bronze_odds
WITH team_scores AS (FROM bronze_scores),
    feed_events AS (FROM bronze_events),
    odds_quotes AS (FROM bronze_odds)
FROM (${team_games})
