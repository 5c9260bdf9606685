-- uses: catalog_records
SELECT record ->> 'key' AS sport, record ->> 'group' AS sport_group, record ->> 'title' AS title,
    record ->> 'description' AS description, (record ->> 'active')::BOOLEAN AS active,
    (record ->> 'has_outrights')::BOOLEAN AS has_outrights, fetched_at
FROM catalog_records
WHERE endpoint = 'sports' AND (record ->> 'key') IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record ->> 'key' ORDER BY fetched_at DESC, response_id DESC, entry_no DESC) = 1
