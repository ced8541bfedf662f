SELECT brand, (changed_at AT TIME ZONE 'UTC')::DATE - days_in::INTEGER AS window_start,
    count(*) AS update_count, count(*) FILTER (is_removed) AS removal_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600e6) AS late_count
FROM (SELECT DISTINCT *, unnest(range(7)) AS days_in FROM place_updates)
WHERE changed_at IS NOT NULL
GROUP BY brand, window_start
