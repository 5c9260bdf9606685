WITH answers AS (
    SELECT response_id, sport, event_id, days_back, commence_time_0,
        CASE WHEN json_valid(body) THEN body::JSON END AS doc,
        nullif(doc ->> 'error_code', '') AS error_code
    FROM odds_responses
), books AS (
    SELECT * EXCLUDE (doc, error_code),
        try_strptime(doc ->> 'timestamp', '%Y-%m-%dT%H:%M:%SZ') AS snapshot_time,
        try_strptime(doc ->> 'previous_timestamp', '%Y-%m-%dT%H:%M:%SZ') AS previous_timestamp,
        try_strptime(doc ->> 'next_timestamp', '%Y-%m-%dT%H:%M:%SZ') AS next_timestamp,
        doc ->> '$.data.sport_key' AS sport_key,
        try_strptime(doc ->> '$.data.commence_time', '%Y-%m-%dT%H:%M:%SZ') AS commence_time,
        doc ->> '$.data.home_team' AS home_team, doc ->> '$.data.away_team' AS away_team,
        unnest(json_extract(doc, '$.data.bookmakers[*]')) AS book
    FROM answers
    WHERE error_code IS NULL
), outcomes AS (
    SELECT *, unnest(json_extract(market, '$.outcomes[*]')) AS outcome
    FROM (SELECT *, unnest(json_extract(book, '$.markets[*]')) AS market FROM books)
)
SELECT * EXCLUDE (book, market, outcome),
    book ->> 'key' AS bookmaker_key, book ->> 'title' AS bookmaker_title,
    try_strptime(book ->> 'last_update', '%Y-%m-%dT%H:%M:%SZ') AS bookmaker_last_update,
    market ->> 'key' AS market_key,
    try_strptime(market ->> 'last_update', '%Y-%m-%dT%H:%M:%SZ') AS market_last_update,
    outcome ->> 'name' AS outcome_name, (outcome ->> 'price')::DOUBLE AS outcome_price,
    (outcome ->> 'point')::DOUBLE AS outcome_point
FROM outcomes
WHERE bookmaker_key IN ('draftkings', 'fanduel') AND market_key IN ('h2h', 'spreads', 'totals')
UNION ALL BY NAME
SELECT * EXCLUDE (doc) FROM answers WHERE error_code IS NOT NULL
