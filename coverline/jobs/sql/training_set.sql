-- uses: matchup_features
FROM (
    SELECT sport, event_id, season, if(season = 2024, 'test', 'train') AS split,
        team_win_ats_window_3, team_win_ats_window_7,
        team_margin_ats_abs_window_3, team_margin_ats_abs_window_7,
        opponent_team_win_ats_window_3, opponent_team_win_ats_window_7,
        opponent_team_margin_ats_abs_window_3, opponent_team_margin_ats_abs_window_7,
        team_win_ats
    FROM matchup_features
)
WHERE COLUMNS(*) IS NOT NULL
