-- uses: publish_silver
SELECT 2 AS run_no, * FROM publish_silver
UNION ALL
SELECT 3, * REPLACE ('reused' AS action) FROM publish_silver
