-- uses: matched_scores
SELECT DISTINCT sport, event_id, team, season, kickoff_datetime, team_name AS home_team,
    opponent AS away_team, team_score AS home_score, opponent_score AS away_score, overtime, week_no
FROM matched_scores
QUALIFY is_home_team OR (
    week_no = 'SuperBowl'
    AND rank() OVER (PARTITION BY sport, event_id, week_no ORDER BY team DESC) = 1)
