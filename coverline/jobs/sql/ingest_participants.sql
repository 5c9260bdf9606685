-- uses: catalog_records
SELECT sport, record ->> 'id' AS participant_id, record ->> 'full_name' AS full_name, fetched_at
FROM catalog_records
WHERE endpoint = 'participants' AND sport IS NOT NULL AND participant_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sport, participant_id
    ORDER BY fetched_at DESC, response_id DESC, entry_no DESC) = 1
