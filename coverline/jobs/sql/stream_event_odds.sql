-- uses: silver_event_odds
FROM silver_event_odds
