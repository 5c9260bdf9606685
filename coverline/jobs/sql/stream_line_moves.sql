-- uses: spread_readings
SELECT snapshot_id, bookmaker_key, sport, event_id, lag(snapshot_time) OVER series AS previous_time,
    snapshot_time, lag(line) OVER series AS previous_line, line AS new_line,
    new_line - previous_line AS line_move
FROM spread_readings
WINDOW series AS (PARTITION BY sport, event_id, bookmaker_key ORDER BY snapshot_time, snapshot_id)
QUALIFY abs(line_move) >= 1
