-- uses: matched_scores
WITH played AS (
    SELECT * REPLACE (
        coalesce(team_turnovers, '0') AS team_turnovers,
        coalesce(team_turnovers_d, '0') AS team_turnovers_d)
    FROM matched_scores
    WHERE team_score != 'Canceled'
), reports AS (
    SELECT DISTINCT sport, event_id, team, season, kickoff_datetime,
        TRY_CAST(regexp_extract(
            COLUMNS('_score$|_downs|_yards|_turnovers'), '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1
        ) AS INT) AS "\0",
        TRY_CAST(regexp_extract(
            COLUMNS('^expected_points_.*'), '^ *([+-]?0*[0-9]{1,308}(\.[0-9]+)?) *$', 1
        ) AS DOUBLE) AS "\0"
    FROM played
)
FROM reports
QUALIFY count(*) OVER (PARTITION BY sport, event_id, team) = 1
