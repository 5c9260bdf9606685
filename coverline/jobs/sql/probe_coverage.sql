-- uses: probe_pairs
SELECT sport, kickoff_datetime, count(*) FILTER (minutes_off <= 10) AS narrow_events,
    count(id) AS wide_events, band_minutes, count(id) FILTER (NOT is_found) AS hidden_events
FROM (
    SELECT *, bool_or(minutes_off <= band_minutes) OVER (PARTITION BY sport, id) AS is_found
    FROM probe_pairs
)
GROUP BY ALL
