-- uses: team_games
SELECT DISTINCT h.sport, h.event_id, h.season, h.team, h.opponent, min(a.team_name) AS feed_name,
    if(count(a.team_name) = 0, 'visitor_unmatched', 'names_differ') AS reason
FROM team_games h LEFT JOIN team_games a
    ON a.sport = h.sport AND a.event_id = h.event_id AND a.is_home = 0
WHERE h.is_home = 1
GROUP BY ALL
HAVING count(*) FILTER (a.team_name = h.opponent) = 0
