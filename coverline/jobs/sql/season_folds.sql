-- uses: training_set
WITH seasons AS (
    SELECT season, split, count(*) AS row_count, count(*) FILTER (team_win_ats = 1) AS covers
    FROM training_set
    GROUP BY ALL
), training AS (FROM seasons WHERE split = 'train')
SELECT season, split,
    if(split = 'train', (SELECT count(*) FROM training t WHERE t.season < s.season), NULL)::INT
        AS fold,
    (SELECT count(*) FROM training)::INT AS fold_count, row_count, covers,
    (sum(row_count) OVER (PARTITION BY split))::BIGINT AS split_rows,
    (SELECT coalesce(sum(row_count), 0) FROM training t WHERE t.season <> s.season)::BIGINT
        AS fit_rows
FROM seasons s
