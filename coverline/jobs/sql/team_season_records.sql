-- uses: team_games
SELECT *, if(cover_rate IS NULL, NULL, rank() OVER (
    PARTITION BY sport, season ORDER BY cover_rate DESC NULLS LAST))::INT AS cover_rank
FROM (
    SELECT sport, season, team, count(*) AS games,
        count(*) FILTER (team_margin > 0) AS wins,
        count(*) FILTER (team_margin < 0) AS losses,
        count(*) FILTER (team_margin = 0) AS "ties",
        count(*) FILTER (team_margin_ats > 0) AS covers,
        count(*) FILTER (team_margin_ats < 0) AS misses,
        count(*) FILTER (team_margin_ats = 0) AS pushes,
        count(*) FILTER (over_margin < 0) AS overs,
        count(*) FILTER (over_margin > 0) AS unders,
        covers / nullif(covers + misses, 0) AS cover_rate
    FROM team_games
    GROUP BY sport, season, team
)
