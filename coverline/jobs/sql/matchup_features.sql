-- uses: games_with_form
FROM (FROM games_with_form WHERE is_home = 1)
JOIN (
    SELECT sport, event_id, team_name AS opponent, COLUMNS('(.*_window_.*)') AS "opponent_\1"
    FROM games_with_form
    WHERE is_home = 0
) USING (sport, event_id, opponent)
