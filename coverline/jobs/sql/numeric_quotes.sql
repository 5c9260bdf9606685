SELECT * REPLACE (
    if(isnan(outcome_price), NULL, outcome_price) AS outcome_price,
    if(isnan(outcome_point), NULL, outcome_point) AS outcome_point)
FROM odds_quotes
