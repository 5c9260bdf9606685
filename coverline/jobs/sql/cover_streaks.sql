-- uses: ordered_games
WITH islands AS (
    SELECT *, lead(team_margin_ats) OVER history AS following_margin,
        lead(place) OVER history IS NULL AS is_last,
        row_number() OVER history
            - row_number() OVER (PARTITION BY sport, team, team_win_ats ORDER BY place) AS island
    FROM ordered_games
    WINDOW history AS (PARTITION BY sport, team ORDER BY place)
)
SELECT sport, team,
    (row_number() OVER (PARTITION BY sport, team ORDER BY min(place)))::INT AS streak_no,
    team_win_ats AS covered, count(*) AS games, min(event_start) AS first_start,
    max(event_start) AS last_start, last(following_margin ORDER BY place) AS next_margin_ats,
    bool_or(is_last) AS ongoing
FROM islands
WHERE team_win_ats IS NOT NULL
GROUP BY sport, team, team_win_ats, island
