-- uses: planned_requests, distinct_snapshots, spread_readings
SELECT sport, event_id, days_back, lookback_time, snapshot_time, snapshot_id, line AS home_spread
FROM (
    SELECT sport, event_id, days_back, max(lookback_time) AS lookback_time
    FROM planned_requests
    GROUP BY ALL
)
JOIN distinct_snapshots USING (sport, event_id)
LEFT JOIN (SELECT snapshot_id, line FROM spread_readings WHERE bookmaker_key = 'draftkings')
    USING (snapshot_id)
WHERE snapshot_time <= lookback_time
QUALIFY row_number() OVER (
    PARTITION BY sport, event_id, days_back ORDER BY snapshot_time DESC, snapshot_id DESC) = 1
