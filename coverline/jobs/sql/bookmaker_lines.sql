-- uses: numeric_quotes
SELECT sport, event_id, days_back, bookmaker_key, market_key, avg(outcome_point) AS line
FROM numeric_quotes
WHERE outcome_point IS NOT NULL AND bookmaker_key IS NOT NULL
    AND outcome_name = CASE market_key WHEN 'spreads' THEN home_team WHEN 'totals' THEN 'Over' END
GROUP BY ALL
