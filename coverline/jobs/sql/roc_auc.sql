-- uses: market_forecasts
-- The rank-sum form of the area, with tied forecasts sharing their mean rank.
WITH scoped AS (
    SELECT 'sport' AS scope, sport, trues, preds FROM market_forecasts
    UNION ALL
    SELECT 'all', '', trues, preds FROM market_forecasts
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM scoped
    WINDOW by_score AS (PARTITION BY scope, sport ORDER BY preds)
)
SELECT scope, sport, count(*) FILTER (trues = 1) AS positives,
    count(*) FILTER (trues = 0) AS negatives,
    (sum(mean_rank * trues) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY scope, sport
