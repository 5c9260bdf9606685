-- uses: games_with_form
SELECT sport, event_id, team, team_name, event_start, is_home, COLUMNS('_window_')
FROM games_with_form
