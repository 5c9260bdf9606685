-- uses: market_forecasts
-- Forecasts have nine decimals, so in billionths all comparisons are between integers.
WITH scores AS (
    SELECT trues, round(preds * 1e9)::BIGINT AS score, min(score) OVER () AS low,
        max(score) OVER () AS high
    FROM market_forecasts
)
SELECT step::INT AS step, (low + (high - low) * step / 9) / 1e9 AS threshold,
    count(*) FILTER (trues = 0) AS wins, count(*) FILTER (trues = 1) AS losses,
    round_even(wins * 1000 / count(*), 0) / 1000 AS win_rate
FROM scores, generate_series(0, 9) steps(step)
WHERE (score - low) * 9 <= (high - low) * step
GROUP BY step, low, high
