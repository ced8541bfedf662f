WITH daily AS (SELECT brand, closed_day AS change_day, count(*) AS n FROM closed_days GROUP BY ALL),
day_before AS (SELECT brand, change_day + 1 AS change_day, n FROM daily)
SELECT brand, change_day, coalesce(daily.n, 0) AS closed_count,
    closed_count - coalesce(day_before.n, 0) AS net_change, closed_count / total AS closed_share
FROM daily
FULL JOIN day_before USING (brand, change_day)
JOIN (SELECT brand, count(*) AS total FROM places GROUP BY brand) USING (brand)
WHERE net_change <> 0
