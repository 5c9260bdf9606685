-- uses: team_games, numeric_quotes
-- The rank-sum form of the area, with tied prices sharing their mean rank.
WITH ranked AS (
    SELECT bookmaker_key, days_back, team_win,
        (rank() OVER by_price + count(*) OVER by_price) / 2 AS mean_rank
    FROM numeric_quotes JOIN team_games USING (sport, event_id)
    WHERE market_key = 'h2h' AND outcome_price > 1 AND bookmaker_key IS NOT NULL
        AND team_name = outcome_name AND team_win IS NOT NULL
    WINDOW by_price AS (PARTITION BY bookmaker_key, days_back ORDER BY outcome_price DESC)
)
SELECT bookmaker_key, days_back, count(*) FILTER (team_win = 1) AS positives,
    count(*) FILTER (team_win = 0) AS negatives,
    (sum(mean_rank * team_win) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY bookmaker_key, days_back
