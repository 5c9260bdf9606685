SELECT *,
    CASE WHEN landed_pages > 0 THEN 'landed' WHEN stored_rows > 0 THEN 'stored' ELSE 'missing' END
        AS status
FROM (
    SELECT t.sport, t.team, y.season::INT AS season,
        '/teams/' || t.team || '/' || y.season || '.htm' AS page_path,
        (SELECT count(*) FROM team_scores s
            WHERE s.sport = t.sport AND s.team = t.team AND s.season = y.season) AS stored_rows,
        (SELECT count(*) FROM score_pages p
            WHERE p.sport = t.sport AND p.team = t.team AND p.season = y.season) AS landed_pages
    FROM (SELECT DISTINCT sport, sports_ref_name AS team FROM team_crosswalk) t,
        generate_series(2015, 2025) y(season)
)
