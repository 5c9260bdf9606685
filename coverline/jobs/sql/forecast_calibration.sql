-- uses: market_forecasts
SELECT season, least(round(preds * 1e9)::BIGINT // 100000000, 9)::INT AS bin_no,
    count(*) AS games, avg(preds) AS mean_preds, avg(trues) AS observed_rate,
    avg((preds - trues) ** 2) AS brier
FROM market_forecasts
GROUP BY ALL
