SELECT DISTINCT sport, id AS event_id, commence_time AS commence_time_0, days_back,
    commence_time - to_hours(24 * days_back) AS lookback_time
FROM feed_events, unnest([0, 1, 3, 7]) AS lookbacks(days_back)
