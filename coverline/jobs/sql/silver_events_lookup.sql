-- uses: known_names
SELECT sport, id AS event_id, kickoff_datetime AS event_start, query_date, team, team_name, season
FROM (SELECT *, strftime(kickoff_datetime, '%Y-%m-%dT%H:%M:%SZ') AS query_date FROM team_scores)
JOIN known_names USING (sport, team)
JOIN feed_events USING (sport, query_date)
WHERE kickoff_datetime >= '2020-06-06' AND team_name IN (home_team, away_team)
UNION BY NAME
FROM event_overrides
