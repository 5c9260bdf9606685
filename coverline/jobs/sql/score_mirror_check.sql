-- uses: matched_scores
WITH told AS (
    SELECT DISTINCT sport, event_id, team, is_home_team,
        try_cast(trunc(try_cast(team_score AS DOUBLE)) AS INT) AS scored,
        try_cast(trunc(try_cast(opponent_score AS DOUBLE)) AS INT) AS allowed
    FROM matched_scores
)
SELECT sport, event_id, count(DISTINCT team) AS teams, count(*) AS reports,
    CASE
        WHEN teams = 1 THEN 'one_sided'
        WHEN reports > 2 THEN 'conflicting'
        WHEN count(scored) + count(allowed) < 4 THEN 'no_score'
        WHEN list(scored ORDER BY team) <> list(allowed ORDER BY team DESC) THEN 'mismatch'
        WHEN count(*) FILTER (is_home_team) <> 1 THEN 'no_single_home'
        ELSE 'ok'
    END AS status
FROM told
GROUP BY sport, event_id
