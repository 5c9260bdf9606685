-- uses: weekly_refresh, team_games
WITH summaries AS (
    SELECT is_new, sport, event_id, team, count(*) AS row_count,
        list_sort(list(DISTINCT [team_score, opponent_score]::VARCHAR)) AS scores,
        list_sort(list(DISTINCT
            [team_spread, team_spread_price, over_points]::DECIMAL(18, 6)[]::VARCHAR)) AS lines
    FROM (
        SELECT false AS is_new, * FROM team_games UNION ALL SELECT true, * FROM weekly_refresh
    )
    GROUP BY ALL
)
SELECT sport, event_id, team,
    CASE WHEN was.row_count IS NULL THEN 'added' WHEN now.row_count IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    coalesce(was.row_count, 0) AS old_rows, coalesce(now.row_count, 0) AS new_rows,
    was.scores IS DISTINCT FROM now.scores AS score_changed,
    was.lines IS DISTINCT FROM now.lines AS line_changed
FROM (FROM summaries WHERE NOT is_new) was
FULL JOIN (FROM summaries WHERE is_new) now USING (sport, event_id, team)
WHERE score_changed OR line_changed OR old_rows <> new_rows
