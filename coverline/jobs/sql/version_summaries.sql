SELECT 1 AS version_no, 'published' AS action, false AS is_latest, count(*) AS team_rows,
    count(team_spread) AS rows_with_spread, max(event_start) AS last_start
FROM (${team_games})
UNION ALL
SELECT 2, 'refreshed', true, count(*), count(team_spread), max(event_start)
FROM (${weekly_refresh})
