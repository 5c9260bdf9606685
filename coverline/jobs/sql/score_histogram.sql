-- uses: market_forecasts
-- Forecasts have nine decimals, so in billionths all comparisons are between integers.
WITH scores AS (
    SELECT trues, round(preds * 1e9)::BIGINT AS score FROM market_forecasts
), ranges AS (
    SELECT trues, if(min(score) = max(score), 500000000, 0) AS slack,
        min(score) - slack AS low, max(score) + slack - low AS span
    FROM scores
    GROUP BY trues
)
SELECT trues, bin_no::INT AS bin_no, (low + span * (bin_no - 1) / 10) / 1e9 AS bin_from,
    (low + span * bin_no / 10) / 1e9 AS bin_to,
    count(*) FILTER (least((score - low) * 10 // span + 1, 10) = bin_no) AS row_count
FROM scores JOIN ranges USING (trues), generate_series(1, 10) bins(bin_no)
GROUP BY ALL
