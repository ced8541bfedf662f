WITH centres AS (
    SELECT code, median(lat) AS centre_lat, median(lon) AS centre_lon
    FROM listings
    WHERE is_located
    GROUP BY code
    HAVING count(*) >= 3
),
judged AS (
    SELECT *,
        CASE WHEN is_located THEN 2 * 6371000 * asin(sqrt(
            pow(sin(radians(lat - centre_lat) / 2), 2) + cos(radians(lat))
            * cos(radians(centre_lat)) * pow(sin(radians(lon - centre_lon) / 2), 2)
        )) END AS centre_metres,
        CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing' WHEN centre_metres > 15000 THEN 'far'
            WHEN is_located THEN 'ok'
            WHEN lon BETWEEN 49 AND 52 AND lat BETWEEN 2 AND 7 THEN 'swapped'
            ELSE 'outside' END AS verdict
    FROM listings LEFT JOIN centres USING (code)
)
SELECT place_id, verdict,
    CASE WHEN is_located THEN j.lat WHEN verdict = 'swapped' THEN j.lon ELSE centre_lat END AS lat,
    CASE WHEN is_located THEN j.lon WHEN verdict = 'swapped' THEN j.lat ELSE centre_lon END AS lon,
    centre_metres
FROM judged j
