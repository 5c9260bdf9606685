-- uses: bookmaker_lines
SELECT * EXCLUDE (path), path[1] AS open_line, path[-1] AS close_line,
    path[-1] - path[1] AS net_move,
    coalesce(list_sum([abs(path[n + 1] - path[n]) FOR n IN range(1, len(path))]), 0) AS total_move
FROM (
    SELECT sport, event_id, bookmaker_key, market_key, max(days_back) AS open_days_back,
        min(days_back) AS close_days_back, list(line ORDER BY days_back DESC) AS path
    FROM bookmaker_lines
    GROUP BY ALL
)
