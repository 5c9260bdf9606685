-- uses: distinct_snapshots, snapshot_outcomes, known_names, ordered_games
WITH latest AS (
    FROM distinct_snapshots
    WHERE received_at < TIMESTAMP '2024-12-07 12:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY sport, event_id ORDER BY snapshot_time DESC, snapshot_id DESC
    ) = 1
), lines AS (
    SELECT snapshot_id, avg(outcome_point) FILTER (NOT isnan(outcome_point)) AS spread,
        avg(outcome_price) FILTER (NOT isnan(outcome_price)) AS spread_price
    FROM snapshot_outcomes
    WHERE bookmaker_title = 'DraftKings' AND market_key = 'spreads' AND outcome_name = home_team
    GROUP BY ALL
), played AS (
    SELECT sport, team, team_win_ats AS covered, team_margin_ats_abs AS miss,
        row_number() OVER (PARTITION BY sport, team ORDER BY place DESC) AS ago
    FROM ordered_games
    WHERE event_start < TIMESTAMP '2024-12-07 12:00:00'
), sole_names AS (
    FROM known_names QUALIFY count(*) OVER (PARTITION BY sport, team_name) = 1
), form AS (
    SELECT sport, team_name,
        if(count(covered) FILTER (ago <= 3) = 3, avg(covered) FILTER (ago <= 3), NULL) AS covered_3,
        if(count(covered) = 7, avg(covered), NULL) AS covered_7,
        if(count(miss) FILTER (ago <= 3) = 3, avg(miss) FILTER (ago <= 3), NULL) AS miss_3,
        if(count(miss) = 7, avg(miss), NULL) AS miss_7
    FROM played JOIN sole_names USING (sport, team)
    WHERE ago <= 7
    GROUP BY sport, team_name
)
SELECT latest.sport, event_id, snapshot_id, commence_time, home_team, away_team,
    spread, spread_price,
    home.covered_3 AS team_win_ats_window_3, home.covered_7 AS team_win_ats_window_7,
    home.miss_3 AS team_margin_ats_abs_window_3, home.miss_7 AS team_margin_ats_abs_window_7,
    away.covered_3 AS opponent_team_win_ats_window_3,
    away.covered_7 AS opponent_team_win_ats_window_7,
    away.miss_3 AS opponent_team_margin_ats_abs_window_3,
    away.miss_7 AS opponent_team_margin_ats_abs_window_7
FROM latest
LEFT JOIN lines USING (snapshot_id)
LEFT JOIN form AS home ON home.sport = latest.sport AND home.team_name = home_team
LEFT JOIN form AS away ON away.sport = latest.sport AND away.team_name = away_team
WHERE commence_time >= TIMESTAMP '2024-12-07 12:00:00'
