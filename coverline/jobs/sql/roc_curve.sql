-- uses: market_forecasts
WITH points AS (
    SELECT row_number() OVER downwards AS point_no, preds AS threshold,
        (sum(sum(trues)) OVER downwards)::BIGINT AS true_positives,
        (sum(sum(1 - trues)) OVER downwards)::BIGINT AS false_positives
    FROM market_forecasts
    GROUP BY preds
    WINDOW downwards AS (ORDER BY preds DESC)
    UNION ALL
    SELECT 0, NULL, 0, 0
)
SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS tpr,
    false_positives / nullif(max(false_positives) OVER (), 0) AS fpr
FROM points
