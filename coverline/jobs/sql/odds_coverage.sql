-- uses: numeric_quotes
WITH requests AS (
    SELECT sport, event_id, days_back, count(*) = count(error_code) AS failed
    FROM odds_quotes
    GROUP BY ALL
)
SELECT *,
    (SELECT count(DISTINCT event_id) FROM requests r WHERE r.sport = m.sport) AS sport_events,
    (SELECT count(*) FROM requests r
        WHERE r.sport = m.sport AND r.days_back = m.days_back AND failed) AS failed_events,
    quoted_events / (SELECT count(DISTINCT event_id) FROM requests r WHERE r.sport = m.sport)
        AS coverage
FROM (
    SELECT sport, days_back, bookmaker_key, market_key,
        count(DISTINCT event_id) FILTER (outcome_price > 1) AS quoted_events
    FROM numeric_quotes
    WHERE bookmaker_key IS NOT NULL AND market_key IS NOT NULL
    GROUP BY ALL
) m
