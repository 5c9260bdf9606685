-- uses: silver_events_lookup
SELECT games.*, event_id, team_name
FROM team_scores games JOIN silver_events_lookup USING (sport, season, team)
WHERE event_start = kickoff_datetime
