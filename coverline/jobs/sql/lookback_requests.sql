-- uses: planned_requests
SELECT r.sport, r.event_id, r.commence_time_0, r.days_back,
    strftime(lookback_time, '%Y-%m-%dT%H:%M:%SZ') AS request_date,
    count(q.event_id) - count(error_code) AS quote_rows, count(error_code) AS error_rows,
    CASE WHEN quote_rows > 0 THEN 'answered' WHEN error_rows > 0 THEN 'failed' ELSE 'open' END
        AS status
FROM planned_requests r LEFT JOIN odds_quotes q
    ON q.sport = r.sport AND q.event_id = r.event_id AND q.days_back = r.days_back
GROUP BY r.sport, r.event_id, r.commence_time_0, r.days_back, lookback_time
