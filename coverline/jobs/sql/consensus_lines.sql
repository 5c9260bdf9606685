-- uses: bookmaker_lines
SELECT sport, event_id, days_back, market_key, count(*) AS bookmakers, min(line) AS min_line,
    median(line) AS median_line, max(line) AS max_line,
    max(line) FILTER (bookmaker_key = 'draftkings') - median(line) AS main_gap
FROM bookmaker_lines
GROUP BY ALL
