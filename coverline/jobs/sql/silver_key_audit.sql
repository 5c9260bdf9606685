-- uses: silver_events_lookup, silver_event_scores, silver_event_odds
WITH counts AS (
    SELECT sport, event_id, coalesce(COLUMNS('(.*_(rows|teams))'), 0) AS "\1"
    FROM (
        SELECT sport, event_id, count(*) AS lookup_rows, count(DISTINCT team) AS lookup_teams
        FROM silver_events_lookup GROUP BY ALL)
    FULL JOIN (SELECT sport, event_id, count(*) AS score_rows FROM silver_event_scores GROUP BY ALL)
        USING (sport, event_id)
    FULL JOIN (SELECT sport, event_id, count(*) AS odds_rows FROM silver_event_odds GROUP BY ALL)
        USING (sport, event_id)
)
SELECT sport, event_id, problem, lookup_rows, lookup_teams, score_rows, odds_rows
FROM counts, unnest([
    if(lookup_rows = 0, 'not_in_lookup', NULL),
    if(lookup_teams = 1 OR lookup_teams > 2, 'not_two_teams', NULL),
    if(lookup_rows > lookup_teams, 'team_repeated', NULL),
    if(score_rows = 0, 'no_result', NULL),
    if(score_rows > 1, 'several_results', NULL),
    if(odds_rows = 0, 'no_odds', NULL)]) AS problems(problem)
WHERE problem IS NOT NULL
