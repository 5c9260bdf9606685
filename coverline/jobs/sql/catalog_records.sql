SELECT response_id, endpoint, sport, fetched_at,
    unnest(records) AS record, generate_subscripts(records, 1) AS entry_no
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS records
    FROM catalog_responses
)
