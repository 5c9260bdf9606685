-- uses: silver_event_odds
WITH cells AS (
    SELECT sport, event_id, regexp_replace(name, '_draftkings_db.$', '') AS cell,
        arg_min(amount, name) FILTER (amount IS NOT NULL) AS closing
    FROM silver_event_odds UNPIVOT INCLUDE NULLS (amount FOR name IN (COLUMNS('_db[01]$')))
    GROUP BY ALL
)
SELECT sport, event_id,
    max(closing) FILTER (cell = 'home_spread_point') AS home_spread,
    max(closing) FILTER (cell = 'home_spread_price') AS home_spread_price,
    max(closing) FILTER (cell = 'away_spread_point') AS away_spread,
    max(closing) FILTER (cell = 'away_spread_price') AS away_spread_price,
    max(closing) FILTER (cell = 'over_total_point') AS over_points,
    max(closing) FILTER (cell = 'over_total_price') AS over_price,
    max(closing) FILTER (cell = 'under_total_point') AS under_points,
    max(closing) FILTER (cell = 'under_total_price') AS under_price
FROM cells
GROUP BY ALL
