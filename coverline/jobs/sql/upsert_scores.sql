-- uses: bronze_scores
SELECT *, 'kept' AS origin FROM team_scores ANTI JOIN bronze_scores USING (sport, team, season)
UNION ALL
SELECT *, 'replaced' FROM bronze_scores SEMI JOIN team_scores USING (sport, team, season)
UNION ALL
SELECT *, 'inserted' FROM bronze_scores ANTI JOIN team_scores USING (sport, team, season)
