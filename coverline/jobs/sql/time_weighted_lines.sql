-- uses: distinct_snapshots, spread_readings
WITH kept AS (
    SELECT snapshot_id, first(commence_time) OVER (
        PARTITION BY sport, event_id ORDER BY snapshot_time DESC, snapshot_id DESC) AS kickoff
    FROM distinct_snapshots
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY sport, event_id, snapshot_time)
), spans AS (
    SELECT *, epoch(coalesce(lead(snapshot_time) OVER series, kickoff) - snapshot_time) AS stood
    FROM spread_readings JOIN kept USING (snapshot_id)
    WHERE snapshot_time < kickoff
    WINDOW series AS (PARTITION BY sport, event_id, bookmaker_key ORDER BY snapshot_time)
)
SELECT sport, event_id, bookmaker_key, count(*) AS readings, min(snapshot_time) AS first_time,
    arg_max(line, snapshot_time) AS last_line, sum(line * stood) / sum(stood) AS weighted_line
FROM spans
GROUP BY ALL
