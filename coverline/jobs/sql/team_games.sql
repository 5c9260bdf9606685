-- uses: silver_events_lookup, silver_event_scores, closing_lines
WITH sides AS (
    SELECT sport, event_id, week_no, overtime, over_points, over_price, under_points, under_price,
        {name: home_team, score: try_cast(trunc(try_cast(home_score AS DOUBLE)) AS INT),
            spread: home_spread, price: home_spread_price} AS host,
        {name: away_team, score: try_cast(trunc(try_cast(away_score AS DOUBLE)) AS INT),
            spread: away_spread, price: away_spread_price} AS visitor
    FROM silver_event_scores JOIN closing_lines USING (sport, event_id)
    WHERE home_score <> 'Canceled'
        AND week_no NOT IN ('Wild Card', 'Division', 'Conf. Champ.', 'SuperBowl')
), facing AS (
    SELECT *, if(team_name = host.name, 1, 0) AS is_home,
        if(is_home = 1, host, visitor) AS us, if(is_home = 1, visitor, host) AS them
    FROM silver_events_lookup JOIN sides USING (sport, event_id)
), margins AS (
    SELECT *, us.score - them.score AS lead_by, lead_by + us.spread AS cover_by,
        us.score + them.score AS total_score, over_points - total_score AS under_by
    FROM facing
)
SELECT sport, event_id, team, season, team_name, them.name AS opponent, is_home, week_no,
    event_start, overtime, us.score AS team_score, them.score AS opponent_score,
    (lead_by > 0)::INT AS team_win, lead_by AS team_margin, abs(lead_by) AS team_margin_abs,
    (cover_by > 0)::INT AS team_win_ats, cover_by AS team_margin_ats,
    abs(cover_by) AS team_margin_ats_abs, (them.spread > lead_by)::INT AS opponent_win_ats,
    total_score, (under_by < 0)::INT AS over_win,
    us.spread AS team_spread, abs(us.spread) AS team_spread_abs, us.price AS team_spread_price,
    1 - 1 / nullif(us.price, 0) AS team_spread_prob,
    them.spread AS opponent_spread, them.price AS opponent_spread_price,
    over_points, over_price, under_points, under_price,
    under_by AS over_margin, abs(under_by) AS over_margin_abs
FROM margins
