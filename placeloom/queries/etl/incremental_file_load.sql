WITH arrivals AS (SELECT file_name, min(delivered_at) AS arrived FROM place_lines GROUP BY ALL)
SELECT file_name, brand,
    CASE WHEN arrived < TIMESTAMPTZ '2024-05-01 00:00:00+00' THEN 1
        WHEN arrived < TIMESTAMPTZ '2024-09-01 00:00:00+00' THEN 2 ELSE 3 END AS run_no,
    count(*) AS row_count, count(province) AS with_province
FROM transformed JOIN arrivals USING (file_name)
GROUP BY ALL
