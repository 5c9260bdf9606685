-- uses: known_names
SELECT entry.*,
    count(*) OVER (PARTITION BY sport, sports_ref_name) AS code_entries,
    EXISTS (
        FROM known_names other
        WHERE other.sport = entry.sport AND other.team <> entry.sports_ref_name
            AND other.team_name IN (entry.sports_odds_name, entry.alt_name_1, entry.alt_name_2)
    ) AS shared_name
FROM (SELECT DISTINCT * FROM team_crosswalk) entry
