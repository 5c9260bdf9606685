-- uses: merged_odds
SELECT sport, event_id, days_back, origin, count(*) - count(error_code) AS quote_rows,
    count(error_code) AS error_rows,
    max(if(isnan(outcome_price), NULL, outcome_price)) AS max_price
FROM merged_odds
GROUP BY ALL
