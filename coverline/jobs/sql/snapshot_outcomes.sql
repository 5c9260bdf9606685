-- uses: distinct_snapshots
WITH books AS (
    SELECT * EXCLUDE (bookmakers), unnest(bookmakers, max_depth := 2) FROM distinct_snapshots
), offers AS (
    SELECT * EXCLUDE (markets), unnest(markets, max_depth := 2) FROM books
)
SELECT * EXCLUDE (outcomes), unnest(outcomes, max_depth := 2) FROM offers
