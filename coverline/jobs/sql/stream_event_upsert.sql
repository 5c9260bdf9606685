-- uses: scan_event_listings
SELECT sport, id, commence_time, home_team, away_team, input_date, response_id,
    min(input_date) OVER (PARTITION BY sport, id) AS first_listed,
    count(*) OVER (PARTITION BY sport, id) AS listings
FROM scan_event_listings
QUALIFY row_number() OVER (
    PARTITION BY sport, id ORDER BY input_date DESC NULLS LAST, response_id DESC, entry_no DESC) = 1
