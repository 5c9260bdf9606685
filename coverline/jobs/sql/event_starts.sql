SELECT sport, kickoff_datetime, strftime(kickoff_datetime, '%Y-%m-%dT%H:%M:%SZ') AS query_date,
    kickoff_datetime - INTERVAL 10 MINUTE AS narrow_from,
    kickoff_datetime + INTERVAL 10 MINUTE AS narrow_to,
    kickoff_datetime - INTERVAL 100 MINUTE AS wide_from,
    kickoff_datetime + INTERVAL 100 MINUTE AS wide_to
FROM (
    SELECT sport, kickoff_datetime FROM team_scores WHERE kickoff_datetime >= '2020-06-06'
    UNION
    SELECT sport, kickoff_datetime FROM extra_probes
)
