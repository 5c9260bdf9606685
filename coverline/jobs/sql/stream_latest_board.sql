-- uses: snapshot_outcomes
SELECT sport, event_id, bookmaker_key, market_key, outcome_name, outcome_price,
    if(isnan(outcome_point), NULL, outcome_point) AS outcome_point, snapshot_time, snapshot_id
FROM snapshot_outcomes
WHERE outcome_price > 1 AND NOT isnan(outcome_price)
    AND bookmaker_key || market_key || outcome_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sport, event_id, bookmaker_key, market_key, outcome_name
    ORDER BY snapshot_time DESC, snapshot_id DESC, outcome_price DESC,
        if(isnan(outcome_point), NULL, outcome_point) DESC NULLS LAST) = 1
