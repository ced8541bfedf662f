WITH gridded AS (
    SELECT *, floor(lat * cells_per_degree)::INTEGER AS cell_y,
        floor(lon * cells_per_degree)::INTEGER AS cell_x,
        count(*) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, brand) AS of_brand
    FROM (SELECT *, unnest([4, 16, 64]) AS cells_per_degree FROM listings WHERE is_located)
)
SELECT cells_per_degree, cell_y, cell_x, count(*) AS place_count,
    count(*) FILTER (list_contains(services, 'pickup')) AS pickup_count,
    first(brand ORDER BY of_brand DESC, brand) AS top_brand,
    avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM gridded
GROUP BY cells_per_degree, cell_y, cell_x
