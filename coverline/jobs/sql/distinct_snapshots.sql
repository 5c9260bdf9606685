SELECT DISTINCT ON (snapshot_id) * FROM odds_snapshots
