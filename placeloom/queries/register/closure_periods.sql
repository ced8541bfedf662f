WITH runs AS (
    SELECT *,
        closed_day - (row_number() OVER (PARTITION BY place_id ORDER BY closed_day))::INTEGER AS run
    FROM closed_days
),
periods AS (
    SELECT place_id, min(closed_day) AS closed_from, max(closed_day) AS closed_till, brand,
        count(*)::INTEGER AS day_count
    FROM runs
    GROUP BY place_id, brand, run
)
SELECT p.*, count(*)::INTEGER AS closure_count
FROM periods p
JOIN usable_closures c ON c.place_id = p.place_id AND first_day BETWEEN closed_from AND closed_till
GROUP BY ALL
