-- uses: upcoming_games, silver_event_scores
WITH reported AS (
    SELECT game.sport, game.event_id, commence_time, game.home_team, game.away_team, spread,
        spread_price, bool_or(home_score = 'Canceled' OR away_score = 'Canceled') AS canceled,
        list_distinct(list(
            if(result.home_team = game.home_team, 1, -1) * (
                TRY_CAST(trunc(TRY_CAST(home_score AS DOUBLE)) AS INT)
                - TRY_CAST(trunc(TRY_CAST(away_score AS DOUBLE)) AS INT))
        )) AS margins
    FROM upcoming_games AS game
    LEFT JOIN silver_event_scores AS result
        ON result.sport = game.sport AND result.event_id = game.event_id
        AND result.home_team IN (game.home_team, game.away_team)
    GROUP BY ALL
)
SELECT * EXCLUDE (canceled, margins),
    CASE
        WHEN canceled THEN 'void'
        WHEN len(margins) = 0 THEN 'open'
        WHEN len(margins) > 1 THEN 'disputed'
        WHEN spread IS NULL THEN 'no_line'
        ELSE ['miss', 'push', 'cover'][sign(margins[1] + spread) + 2]
    END AS status,
    if(status IN ('void', 'open', 'disputed'), NULL, margins[1]) AS home_margin,
    CASE status WHEN 'cover' THEN 1 WHEN 'push' THEN 0 WHEN 'miss' THEN 0 END AS trues
FROM reported
