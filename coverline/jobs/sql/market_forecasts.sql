-- uses: team_games, numeric_quotes
WITH chances AS (
    SELECT sport, event_id, outcome_name, avg(1 / outcome_price) AS chance
    FROM numeric_quotes
    WHERE market_key = 'h2h' AND outcome_price > 1
    GROUP BY ALL
)
SELECT sport, event_id, season, h.chance AS home_chance, a.chance AS away_chance,
    team_win AS trues, round(h.chance / (h.chance + a.chance), 9) AS preds
FROM team_games JOIN chances h USING (sport, event_id) JOIN chances a USING (sport, event_id)
WHERE is_home = 1 AND team_win IS NOT NULL
    AND h.outcome_name = team_name AND a.outcome_name = opponent
