-- uses: scan_score_tables
WITH latest_pages AS (
    FROM scan_score_tables
    QUALIFY rank() OVER (
        PARTITION BY sport, team, season ORDER BY fetched_at DESC, page_id DESC) = 1
), dated AS (
    SELECT *, try_strptime(
        (season + regexp_matches(cells[3], '^(January|February)')::INT)
            || ' ' || cells[3] || ' ' || cells[4],
        '%Y %B %-d %-I:%M%p ET') AS local_time
    FROM latest_pages
    WHERE len(cells) = 25 AND cells[10] IS DISTINCT FROM 'Bye Week'
)
SELECT sport, cells[1] AS week_no, cells[2] AS kickoff_day_of_week, cells[3] AS kickoff_date,
    cells[4] AS kickoff_time, cells[5] AS data_set, cells[6] AS w_or_l,
    cells[7] IS NOT NULL AS overtime, cells[8] AS win_loss_record,
    cells[9] IS NULL AS is_home_team, cells[10] AS opponent, cells[11] AS team_score,
    cells[12] AS opponent_score, cells[13] AS team_first_downs, cells[14] AS team_total_yards,
    cells[15] AS team_pass_yards, cells[16] AS team_rush_yards, cells[17] AS team_turnovers,
    cells[18] AS team_first_downs_d, cells[19] AS team_total_yards_d,
    cells[20] AS team_pass_yards_d, cells[21] AS team_rush_yards_d, cells[22] AS team_turnovers_d,
    cells[23] AS expected_points_offense, cells[24] AS expected_points_defense,
    cells[25] AS expected_points_special_teams, season, team,
    timezone('UTC', timezone('America/New_York', local_time)) AS kickoff_datetime,
    'UTC' AS kickoff_timezone
FROM dated
WHERE local_time IS NOT NULL
