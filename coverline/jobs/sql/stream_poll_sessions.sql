-- uses: distinct_snapshots
WITH breaks AS (
    SELECT sport, event_id, snapshot_time, snapshot_time - INTERVAL 30 MINUTE
        > lag(snapshot_time) OVER (PARTITION BY sport, event_id ORDER BY snapshot_time) AS is_break
    FROM distinct_snapshots
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY sport, event_id ORDER BY snapshot_time)
        AS session_no
    FROM breaks
)
SELECT sport, event_id, min(snapshot_time) AS first_time, max(snapshot_time) AS last_time,
    count(*) AS snapshots
FROM numbered
GROUP BY sport, event_id, session_no
