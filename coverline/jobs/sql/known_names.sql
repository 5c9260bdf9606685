SELECT DISTINCT sport, sports_ref_name AS team, team_name
FROM team_crosswalk, unnest([sports_odds_name, alt_name_1, alt_name_2]) AS names(team_name)
WHERE team_name IS NOT NULL
