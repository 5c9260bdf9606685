-- uses: known_names, matched_scores
SELECT DISTINCT sport, season, team, kickoff_datetime,
    CASE
        WHEN NOT EXISTS (FROM known_names n WHERE n.sport = g.sport AND n.team = g.team)
            THEN 'unknown_team'
        WHEN NOT EXISTS (
            FROM feed_events e
            WHERE e.sport = g.sport
                AND e.query_date = strftime(g.kickoff_datetime, '%Y-%m-%dT%H:%M:%SZ'))
            THEN 'no_event'
        ELSE 'no_name_match'
    END AS reason
FROM team_scores g ANTI JOIN matched_scores USING (sport, season, team, kickoff_datetime)
WHERE kickoff_datetime >= '2020-06-06'
