-- uses: matchup_features
WITH labelled AS (
    FROM matchup_features WHERE season <> 2024 AND team_win_ats IS NOT NULL
    UNION ALL BY NAME
    SELECT NULL AS team_win_ats
)
SELECT feature, count(amount) AS filled_rows, count(team_win_ats) - count(amount) AS null_rows,
    avg(amount) AS mean_value, stddev_pop(amount) AS std_value, min(amount) AS min_value,
    max(amount) AS max_value, nullif(corr(amount, team_win_ats), 'NaN') AS correlation
FROM labelled UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS('_window_|^team_spread_abs$')))
GROUP BY feature
