-- uses: scan_event_listings
WITH announced AS (
    FROM scan_event_listings
    WHERE input_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sport, id, input_date ORDER BY response_id DESC, entry_no DESC) = 1
), flagged AS (
    SELECT *, commence_time IS DISTINCT FROM
        lag(commence_time) OVER (PARTITION BY sport, id ORDER BY input_date) AS moved
    FROM announced
), versioned AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY sport, id ORDER BY input_date))::INT AS version_no
    FROM flagged
)
SELECT sport, id, version_no, commence_time, min(input_date) AS valid_from,
    lead(min(input_date)) OVER in_order AS valid_to, count(*) AS listings,
    date_diff('second', lag(commence_time) OVER in_order, commence_time) AS moved_seconds
FROM versioned
GROUP BY sport, id, version_no, commence_time
WINDOW in_order AS (PARTITION BY sport, id ORDER BY version_no)
