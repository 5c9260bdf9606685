-- uses: ordered_games
SELECT * EXCLUDE (place, first_key, second_key, third_key),
    if(count(team_win) OVER w3 = 3, avg(team_win) OVER w3, NULL)
        AS team_win_window_3,
    if(count(team_win_ats) OVER w3 = 3, avg(team_win_ats) OVER w3, NULL)
        AS team_win_ats_window_3,
    if(count(team_margin_ats_abs) OVER w3 = 3, avg(team_margin_ats_abs) OVER w3, NULL)
        AS team_margin_ats_abs_window_3,
    if(count(over_win) OVER w3 = 3, avg(over_win) OVER w3, NULL)
        AS over_win_window_3,
    if(count(over_margin_abs) OVER w3 = 3, avg(over_margin_abs) OVER w3, NULL)
        AS over_margin_abs_window_3,
    if(count(team_win) OVER w5 = 5, avg(team_win) OVER w5, NULL)
        AS team_win_window_5,
    if(count(team_win_ats) OVER w5 = 5, avg(team_win_ats) OVER w5, NULL)
        AS team_win_ats_window_5,
    if(count(team_margin_ats_abs) OVER w5 = 5, avg(team_margin_ats_abs) OVER w5, NULL)
        AS team_margin_ats_abs_window_5,
    if(count(over_win) OVER w5 = 5, avg(over_win) OVER w5, NULL)
        AS over_win_window_5,
    if(count(over_margin_abs) OVER w5 = 5, avg(over_margin_abs) OVER w5, NULL)
        AS over_margin_abs_window_5,
    if(count(team_win) OVER w7 = 7, avg(team_win) OVER w7, NULL)
        AS team_win_window_7,
    if(count(team_win_ats) OVER w7 = 7, avg(team_win_ats) OVER w7, NULL)
        AS team_win_ats_window_7,
    if(count(team_margin_ats_abs) OVER w7 = 7, avg(team_margin_ats_abs) OVER w7, NULL)
        AS team_margin_ats_abs_window_7,
    if(count(over_win) OVER w7 = 7, avg(over_win) OVER w7, NULL)
        AS over_win_window_7,
    if(count(over_margin_abs) OVER w7 = 7, avg(over_margin_abs) OVER w7, NULL)
        AS over_margin_abs_window_7
FROM ordered_games
WINDOW
    w3 AS (PARTITION BY sport, team ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    w5 AS (PARTITION BY sport, team ORDER BY place ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    w7 AS (PARTITION BY sport, team ORDER BY place ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
