-- uses: unmatched_games, known_names
SELECT sport, season, team, kickoff_datetime AS event_start, id AS event_id, query_date, team_name,
    date_diff('second', kickoff_datetime, commence_time) AS seconds_off,
    count(DISTINCT id) OVER (PARTITION BY sport, season, team, kickoff_datetime) AS candidates
FROM unmatched_games JOIN known_names USING (sport, team) JOIN feed_events USING (sport)
WHERE team_name IN (home_team, away_team) AND abs(seconds_off) <= 72 * 3600
QUALIFY row_number() OVER (
    PARTITION BY sport, season, team, kickoff_datetime
    ORDER BY abs(seconds_off), commence_time, id, query_date, team_name) = 1
