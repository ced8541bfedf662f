WITH fine AS (
    SELECT place_id, brand, lat, lon,
        count(*) OVER (PARTITION BY brand, floor(lat * 64), floor(lon * 64)) AS in_64
    FROM listings
    WHERE is_located
),
middle AS (
    SELECT *,
        count_if(in_64 < 5) OVER (PARTITION BY brand, floor(lat * 16), floor(lon * 16)) AS in_16
    FROM fine
),
coarse AS (
    SELECT *,
        count_if(in_64 < 5 AND in_16 < 5)
            OVER (PARTITION BY brand, floor(lat * 4), floor(lon * 4)) AS in_4
    FROM middle
)
SELECT place_id, p.brand,
    CASE WHEN in_64 >= 5 THEN 64 WHEN in_16 >= 5 THEN 16 WHEN in_4 >= 5 THEN 4 END
        AS cells_per_degree,
    (floor(c.lat * cells_per_degree) + 0.5) / cells_per_degree AS lat,
    (floor(c.lon * cells_per_degree) + 0.5) / cells_per_degree AS lon,
    CASE cells_per_degree WHEN 64 THEN in_64 WHEN 16 THEN in_16 WHEN 4 THEN in_4 END::BIGINT
        AS group_size
FROM places p
LEFT JOIN coarse c USING (place_id)
