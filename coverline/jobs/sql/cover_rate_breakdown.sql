-- uses: team_games
SELECT coalesce(season::VARCHAR, 'all') AS season_label, coalesce(ground, 'all') AS venue,
    coalesce(band, 'all') AS spread_band, count(*) AS team_rows,
    count(*) FILTER (team_margin_ats > 0) AS covers,
    count(*) FILTER (team_margin_ats = 0) AS pushes,
    covers / team_rows AS cover_rate, avg(team_margin_ats_abs) AS mean_miss
FROM (
    SELECT *, if(is_home = 1, 'home', 'away') AS ground,
        if(team_spread_abs >= 7, 'big_', '')
            || ['favourite', 'even', 'underdog'][sign(team_spread) + 2] AS band
    FROM team_games
    WHERE team_margin_ats IS NOT NULL
)
GROUP BY CUBE (season, ground, band)
HAVING count(*) > 0
