-- uses: snapshot_outcomes
SELECT sport, event_id, bookmaker_key, snapshot_time, snapshot_id, min(outcome_point) AS line
FROM snapshot_outcomes
WHERE market_key = 'spreads' AND outcome_name = home_team AND NOT isnan(outcome_point)
    AND bookmaker_key IS NOT NULL
GROUP BY ALL
