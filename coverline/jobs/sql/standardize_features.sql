-- uses: training_set
SELECT sport, event_id, season, split,
    (COLUMNS('(.*_window_.*)') - avg(COLUMNS('(.*_window_.*)')) FILTER (split = 'train') OVER ())
        / coalesce(
            nullif(stddev_pop(COLUMNS('(.*_window_.*)')) FILTER (split = 'train') OVER (), 0), 1)
        AS "\1",
    team_win_ats
FROM training_set
