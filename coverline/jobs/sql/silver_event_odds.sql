WITH sided AS (
    SELECT sport, event_id, if(isnan(outcome_price), NULL, outcome_price) AS price,
        if(isnan(outcome_point), NULL, outcome_point) AS point,
        if(bookmaker_title = 'DraftKings' AND outcome_name = side.name,
            side.word || ' ' || market_key || ' ' || days_back, NULL) AS cell
    FROM odds_quotes, unnest([
        {word: 'home', name: home_team}, {word: 'away', name: away_team},
        {word: 'over', name: 'Over'}, {word: 'under', name: 'Under'}]) AS sides(side)
)
SELECT sport, event_id,
    avg(price) FILTER (cell = 'home spreads 0') AS home_spread_price_draftkings_db0,
    avg(point) FILTER (cell = 'home spreads 0') AS home_spread_point_draftkings_db0,
    avg(price) FILTER (cell = 'home spreads 1') AS home_spread_price_draftkings_db1,
    avg(point) FILTER (cell = 'home spreads 1') AS home_spread_point_draftkings_db1,
    avg(price) FILTER (cell = 'home spreads 3') AS home_spread_price_draftkings_db3,
    avg(point) FILTER (cell = 'home spreads 3') AS home_spread_point_draftkings_db3,
    avg(price) FILTER (cell = 'home spreads 7') AS home_spread_price_draftkings_db7,
    avg(point) FILTER (cell = 'home spreads 7') AS home_spread_point_draftkings_db7,
    avg(price) FILTER (cell = 'away spreads 0') AS away_spread_price_draftkings_db0,
    avg(point) FILTER (cell = 'away spreads 0') AS away_spread_point_draftkings_db0,
    avg(price) FILTER (cell = 'away spreads 1') AS away_spread_price_draftkings_db1,
    avg(point) FILTER (cell = 'away spreads 1') AS away_spread_point_draftkings_db1,
    avg(price) FILTER (cell = 'away spreads 3') AS away_spread_price_draftkings_db3,
    avg(point) FILTER (cell = 'away spreads 3') AS away_spread_point_draftkings_db3,
    avg(price) FILTER (cell = 'away spreads 7') AS away_spread_price_draftkings_db7,
    avg(point) FILTER (cell = 'away spreads 7') AS away_spread_point_draftkings_db7,
    avg(price) FILTER (cell = 'home h2h 0') AS home_h2h_draftkings_db0,
    avg(price) FILTER (cell = 'home h2h 1') AS home_h2h_draftkings_db1,
    avg(price) FILTER (cell = 'home h2h 3') AS home_h2h_draftkings_db3,
    avg(price) FILTER (cell = 'home h2h 7') AS home_h2h_draftkings_db7,
    avg(price) FILTER (cell = 'away h2h 0') AS away_h2h_draftkings_db0,
    avg(price) FILTER (cell = 'away h2h 1') AS away_h2h_draftkings_db1,
    avg(price) FILTER (cell = 'away h2h 3') AS away_h2h_draftkings_db3,
    avg(price) FILTER (cell = 'away h2h 7') AS away_h2h_draftkings_db7,
    avg(price) FILTER (cell = 'over totals 0') AS over_total_price_draftkings_db0,
    avg(point) FILTER (cell = 'over totals 0') AS over_total_point_draftkings_db0,
    avg(price) FILTER (cell = 'over totals 1') AS over_total_price_draftkings_db1,
    avg(point) FILTER (cell = 'over totals 1') AS over_total_point_draftkings_db1,
    avg(price) FILTER (cell = 'over totals 3') AS over_total_price_draftkings_db3,
    avg(point) FILTER (cell = 'over totals 3') AS over_total_point_draftkings_db3,
    avg(price) FILTER (cell = 'over totals 7') AS over_total_price_draftkings_db7,
    avg(point) FILTER (cell = 'over totals 7') AS over_total_point_draftkings_db7,
    avg(price) FILTER (cell = 'under totals 0') AS under_total_price_draftkings_db0,
    avg(point) FILTER (cell = 'under totals 0') AS under_total_point_draftkings_db0,
    avg(price) FILTER (cell = 'under totals 1') AS under_total_price_draftkings_db1,
    avg(point) FILTER (cell = 'under totals 1') AS under_total_point_draftkings_db1,
    avg(price) FILTER (cell = 'under totals 3') AS under_total_price_draftkings_db3,
    avg(point) FILTER (cell = 'under totals 3') AS under_total_point_draftkings_db3,
    avg(price) FILTER (cell = 'under totals 7') AS under_total_price_draftkings_db7,
    avg(point) FILTER (cell = 'under totals 7') AS under_total_point_draftkings_db7
FROM sided
GROUP BY ALL
