-- uses: snapshot_outcomes
WITH best AS (
    FROM snapshot_outcomes
    WHERE market_key = 'h2h' AND outcome_price > 1 AND NOT isnan(outcome_price)
        AND bookmaker_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id, outcome_name ORDER BY outcome_price DESC, bookmaker_key) = 1
)
SELECT snapshot_id, h.sport, h.event_id, h.snapshot_time,
    h.outcome_price AS home_price, h.bookmaker_key AS home_bookmaker,
    a.outcome_price AS away_price, a.bookmaker_key AS away_bookmaker,
    1 / home_price + 1 / away_price AS implied_total, implied_total < 0.999999 AS arbitrage
FROM best h JOIN best a USING (snapshot_id)
WHERE h.outcome_name = h.home_team AND a.outcome_name = a.away_team
