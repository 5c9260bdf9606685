-- uses: team_games, weekly_refresh
WITH both_versions AS (
    SELECT 'v1' AS requested, * FROM team_games
    UNION ALL
    SELECT 'latest', * FROM weekly_refresh
)
SELECT requested, sport, season, count(*) AS team_rows, count(DISTINCT event_id) AS events,
    count(*) FILTER (is_home * team_win = 1) AS home_wins,
    count(*) FILTER (is_home * team_win_ats = 1) AS home_covers,
    count(*) FILTER (is_home * over_win = 1) AS overs,
    avg(if(is_home = 1, total_score, NULL)) AS mean_total_score
FROM both_versions
GROUP BY ALL
