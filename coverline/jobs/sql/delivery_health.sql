-- uses: scan_score_tables, bronze_odds
WITH responses AS (
    SELECT 'catalog_responses' AS source, * FROM catalog_responses
    UNION ALL BY NAME
    SELECT 'event_responses' AS source, * FROM event_responses
    UNION ALL BY NAME
    SELECT 'odds_responses' AS source, * FROM odds_responses
), game_rows AS (
    SELECT page_id, len(cells) = 25 AND try_strptime(
        (season + regexp_matches(cells[3], '^(January|February)')::INT)
            || ' ' || cells[3] || ' ' || cells[4],
        '%Y %B %-d %-I:%M%p ET') IS NOT NULL AS accepted
    FROM scan_score_tables
    WHERE cells[10] IS DISTINCT FROM 'Bye Week' AND cells[3] IS DISTINCT FROM 'Playoffs'
), judged AS (
    SELECT source, sport, fetched_at,
        CASE
            WHEN (doc ->> 'error_code') <> '' THEN 'failed'
            WHEN json_type(doc) IS DISTINCT FROM IF(endpoint IS NULL, 'OBJECT', 'ARRAY')
                THEN 'unreadable'
            WHEN endpoint = 'sports' AND list_count(doc ->> '$[*].key') > 0 THEN 'usable'
            WHEN endpoint <> 'sports' AND list_count(doc ->> '$[*].id') > 0 THEN 'usable'
            WHEN source = 'event_responses' AND json_array_length(doc, '$.data') > 0 THEN 'usable'
            WHEN source = 'odds_responses' AND response_id IN (SELECT response_id FROM bronze_odds)
                THEN 'usable'
            ELSE 'empty'
        END AS outcome
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM responses)
    UNION ALL
    SELECT 'score_pages', sport, fetched_at,
        CASE
            WHEN page_id IN (SELECT page_id FROM game_rows WHERE accepted) THEN 'usable'
            WHEN page_id IN (SELECT page_id FROM game_rows) THEN 'unreadable'
            WHEN regexp_replace(html, '(?s)<!--.*?-->', '', 'g') ILIKE '%</table>%</table>%'
                THEN 'empty'
            ELSE 'unreadable'
        END
    FROM score_pages
)
SELECT source, sport, outcome, count(*) AS files, max(fetched_at) AS last_fetched_at
FROM judged
GROUP BY ALL
