WITH reports AS (
    SELECT sport, team, kickoff_datetime,
        try_cast(trunc(try_cast(team_score AS DOUBLE)) AS INT) AS scored,
        try_cast(trunc(try_cast(opponent_score AS DOUBLE)) AS INT) AS allowed
    FROM team_scores
    WHERE scored IS NOT NULL AND allowed IS NOT NULL
        AND week_no NOT IN ('Wild Card', 'Division', 'Conf. Champ.', 'SuperBowl')
    QUALIFY row_number() OVER (
        PARTITION BY sport, team, kickoff_datetime ORDER BY scored DESC, allowed DESC) = 1
), histories AS (
    SELECT sport, team, count(*) AS games, max(kickoff_datetime) AS last_kickoff,
        list((scored > allowed)::INT ORDER BY kickoff_datetime DESC) AS won
    FROM reports
    GROUP BY ALL
)
SELECT * EXCLUDE (won), if(games >= 3, list_avg(won[:3]), NULL) AS team_win_window_3,
    if(games >= 5, list_avg(won[:5]), NULL) AS team_win_window_5,
    if(games >= 7, list_avg(won[:7]), NULL) AS team_win_window_7
FROM histories
