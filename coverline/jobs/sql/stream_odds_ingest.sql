-- uses: bronze_odds
FROM bronze_odds
