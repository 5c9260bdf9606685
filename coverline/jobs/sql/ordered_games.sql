-- uses: team_games
SELECT *, row_number() OVER () AS place
FROM (
    SELECT event_start AS first_key, event_id AS second_key, team_name AS third_key, *
    FROM team_games
    ORDER BY ALL NULLS FIRST
)
