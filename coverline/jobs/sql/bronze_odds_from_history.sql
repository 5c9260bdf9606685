-- uses: planned_requests, snapshot_outcomes
WITH polls AS (
    SELECT sport, event_id, snapshot_time, max(snapshot_id) AS snapshot_id,
        lag(snapshot_time) OVER in_order AS previous_timestamp,
        lead(snapshot_time) OVER in_order AS next_timestamp
    FROM odds_snapshots
    GROUP BY sport, event_id, snapshot_time
    WINDOW in_order AS (PARTITION BY sport, event_id ORDER BY snapshot_time)
), chosen AS (
    SELECT r.sport, r.event_id, days_back, commence_time_0, snapshot_id, snapshot_time,
        previous_timestamp, next_timestamp
    FROM (FROM planned_requests SEMI JOIN polls USING (sport, event_id)) r
    ASOF LEFT JOIN polls p
        ON r.sport = p.sport AND r.event_id = p.event_id AND r.lookback_time >= p.snapshot_time
)
SELECT chosen.*, o.* EXCLUDE (snapshot_id, sport, event_id, snapshot_time, received_at)
FROM chosen JOIN snapshot_outcomes o ON o.snapshot_id = chosen.snapshot_id
WHERE bookmaker_key IN ('draftkings', 'fanduel') AND market_key IN ('h2h', 'spreads', 'totals')
UNION ALL BY NAME
SELECT *, 'NO_SNAPSHOT' AS error_code FROM chosen WHERE snapshot_id IS NULL
