-- uses: probe_pairs
SELECT sport, id, commence_time, home_team, away_team, input_date, previous_timestamp,
    next_timestamp, kickoff_datetime AS event_start,
    strftime(kickoff_datetime, '%Y-%m-%dT%H:%M:%SZ') AS query_date,
    kickoff_datetime - to_minutes(band_minutes) AS query_commencetimefrom,
    kickoff_datetime + to_minutes(band_minutes) AS query_commencetimeto
FROM probe_pairs
WHERE minutes_off <= band_minutes
QUALIFY row_number() OVER (PARTITION BY sport, id ORDER BY kickoff_datetime DESC) = 1
