WITH entries AS (
    SELECT response_id, sport, doc, unnest(json_extract(doc, '$.data[*]')) AS entry,
        generate_subscripts(json_extract(doc, '$.data[*]'), 1)::INT AS entry_no
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM event_responses)
)
SELECT response_id, entry_no, sport, entry ->> 'id' AS id,
    try_strptime(entry ->> 'commence_time', '%Y-%m-%dT%H:%M:%SZ') AS commence_time,
    entry ->> 'home_team' AS home_team, entry ->> 'away_team' AS away_team,
    try_strptime(doc ->> 'timestamp', '%Y-%m-%dT%H:%M:%SZ') AS input_date,
    try_strptime(doc ->> 'previous_timestamp', '%Y-%m-%dT%H:%M:%SZ') AS previous_timestamp,
    try_strptime(doc ->> 'next_timestamp', '%Y-%m-%dT%H:%M:%SZ') AS next_timestamp
FROM entries
WHERE id IS NOT NULL AND commence_time IS NOT NULL
