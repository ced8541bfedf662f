WITH RECURSIVE links AS MATERIALIZED (SELECT place_id, other_id FROM distances WHERE metres <= 50),
reach (place_id, brand, reached) AS (
    SELECT place_id, brand, place_id FROM listings WHERE is_located
    UNION
    SELECT reach.place_id, brand, other_id FROM reach JOIN links ON links.place_id = reached
),
sites AS (SELECT place_id, brand, min(reached) AS site_id FROM reach GROUP BY ALL)
SELECT place_id, site_id, count(*) OVER (PARTITION BY site_id) AS site_size,
    (count(DISTINCT brand) OVER (PARTITION BY site_id))::INTEGER AS brand_count
FROM sites
