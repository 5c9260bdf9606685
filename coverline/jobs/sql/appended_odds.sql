-- uses: bronze_odds
SELECT *, 'kept' AS origin FROM odds_quotes
UNION ALL BY NAME
SELECT *, 'inserted' AS origin FROM bronze_odds
