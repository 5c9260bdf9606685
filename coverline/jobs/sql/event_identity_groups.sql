WITH RECURSIVE sides AS (
    SELECT sport, id, commence_time, unnest([home_team, away_team]) AS team_name FROM feed_events
), links AS (
    SELECT DISTINCT sport, a.id AS reached, b.id AS onward
    FROM sides a JOIN sides b USING (sport, team_name)
    WHERE abs(epoch(a.commence_time) - epoch(b.commence_time)) <= 24 * 3600
), reach(sport, event_id, reached) AS (
    SELECT sport, id, id FROM feed_events
    UNION
    SELECT sport, event_id, onward FROM reach JOIN links USING (sport, reached)
)
SELECT sport, event_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY ALL
