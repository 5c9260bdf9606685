-- uses: known_names
-- DuckDB counts edits in bytes, so each pair of names is first respelt in single-byte letters.
WITH gaps AS (
    SELECT sport, team_name AS feed_name, count(DISTINCT id) AS events
    FROM (SELECT sport, id, unnest([home_team, away_team]) AS team_name FROM feed_events)
    ANTI JOIN known_names USING (sport, team_name)
    WHERE team_name IS NOT NULL
    GROUP BY ALL
), spelt AS (
    SELECT sport, feed_name, team_name, team, string_split(lower(feed_name), '') AS theirs,
        string_split(lower(team_name), '') AS ours, list_distinct(theirs || ours) AS letters
    FROM gaps JOIN known_names USING (sport)
), closest AS (
    SELECT sport, feed_name, team_name AS suggested_name, team AS suggested_team,
        levenshtein(
            array_to_string([chr(list_position(letters, c)) FOR c IN theirs], ''),
            array_to_string([chr(list_position(letters, c)) FOR c IN ours], ''))::INT AS distance
    FROM spelt
    WHERE distance <= 3
    QUALIFY row_number() OVER (
        PARTITION BY sport, feed_name ORDER BY distance, team_name, team) = 1
)
FROM gaps LEFT JOIN closest USING (sport, feed_name)
