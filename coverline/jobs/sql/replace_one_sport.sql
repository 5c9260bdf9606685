-- uses: bronze_scores
SELECT sport, season, count(*) AS row_count, count(DISTINCT team) AS teams,
    min(kickoff_datetime) AS first_kickoff, max(kickoff_datetime) AS last_kickoff
FROM (
    FROM team_scores WHERE sport <> 'gridiron_national'
    UNION ALL BY NAME
    FROM bronze_scores WHERE sport = 'gridiron_national'
)
GROUP BY ALL
