-- uses: distinct_snapshots, snapshot_outcomes
SELECT sport, date_trunc('hour', snapshot_time) AS hour_start, count(*) AS snapshots,
    coalesce(sum(listed), 0)::BIGINT AS outcomes, count(*) - count(listed) AS empty_snapshots,
    count(*) FILTER (date_sub('second', snapshot_time, received_at) > 600) AS late_snapshots,
    max(date_sub('second', snapshot_time, received_at)) AS max_delay_seconds
FROM distinct_snapshots
LEFT JOIN (SELECT snapshot_id, count(*) AS listed FROM snapshot_outcomes GROUP BY ALL)
    USING (snapshot_id)
GROUP BY ALL
