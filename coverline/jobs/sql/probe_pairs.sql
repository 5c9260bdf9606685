-- uses: bronze_scores, scan_event_listings
-- Every probe with each event in its wide band, or with nulls if there is none.
WITH probes AS (
    SELECT sport, kickoff_datetime FROM bronze_scores WHERE kickoff_datetime >= '2020-06-06'
    UNION
    SELECT sport, kickoff_datetime FROM extra_probes
), listed AS (
    FROM scan_event_listings
    QUALIFY row_number() OVER (
        PARTITION BY sport, id
        ORDER BY input_date DESC NULLS LAST, response_id DESC, entry_no DESC) = 1
), pairs AS (
    SELECT probes.*, listed.* EXCLUDE (sport),
        abs(epoch(commence_time) - epoch(kickoff_datetime)) / 60 AS minutes_off
    FROM probes LEFT JOIN listed ON probes.sport = listed.sport
        AND abs(epoch(commence_time) - epoch(kickoff_datetime)) <= 6000
)
SELECT *, if(min(minutes_off) OVER (PARTITION BY sport, kickoff_datetime) <= 10, 10, 100)
    AS band_minutes
FROM pairs
