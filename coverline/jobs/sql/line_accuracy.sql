-- uses: team_games, numeric_quotes
WITH errors AS (
    SELECT season, bookmaker_key, days_back, team_margin + line AS miss
    FROM team_games JOIN (
        SELECT sport, event_id, bookmaker_key, days_back, outcome_name AS team_name,
            avg(outcome_point) AS line
        FROM numeric_quotes
        WHERE market_key = 'spreads' AND bookmaker_key IS NOT NULL
        GROUP BY ALL
    ) USING (sport, event_id, team_name)
    WHERE is_home = 1 AND miss IS NOT NULL
)
SELECT season, bookmaker_key, days_back, count(*) AS games,
    count(*) FILTER (miss > 0) AS home_covers, avg(miss) AS mean_error,
    avg(abs(miss)) AS mean_abs_error, sqrt(avg(miss * miss)) AS rms_error
FROM errors
GROUP BY ALL
