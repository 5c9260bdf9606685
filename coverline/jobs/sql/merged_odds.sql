-- uses: bronze_odds
WITH best_tries AS (
    SELECT bronze_odds.*
    FROM bronze_odds JOIN (SELECT response_id, fetched_at FROM odds_responses) USING (response_id)
    QUALIFY rank() OVER (
        PARTITION BY sport, event_id, days_back
        ORDER BY error_code IS NOT NULL, fetched_at DESC, response_id DESC) = 1
), stored_requests AS (
    SELECT sport, event_id, days_back, bool_or(error_code IS NULL) AS has_odds
    FROM odds_quotes
    GROUP BY ALL
), accepted AS (
    SELECT best_tries.*, if(has_odds IS NULL, 'inserted', 'replaced') AS origin
    FROM best_tries LEFT JOIN stored_requests USING (sport, event_id, days_back)
    WHERE error_code IS NULL OR has_odds IS NOT TRUE
)
SELECT *, 'kept' AS origin FROM odds_quotes ANTI JOIN accepted USING (sport, event_id, days_back)
UNION ALL BY NAME
FROM accepted
