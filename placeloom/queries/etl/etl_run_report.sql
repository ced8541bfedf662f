SELECT 'total' AS metric, 'all' AS item, count(*) AS record_count FROM transformed
UNION ALL
SELECT 'missing_postal', 'all', count(*) FROM transformed WHERE postal_code IS NULL
UNION ALL
SELECT 'missing_coordinates', 'all', count(*) FROM transformed WHERE lat IS NULL OR lon IS NULL
UNION ALL
SELECT 'brand', brand, count(*) FROM transformed GROUP BY brand
UNION ALL
SELECT 'province', coalesce(province, 'Unknown'), count(*) FROM transformed GROUP BY province
UNION ALL
SELECT 'service', service, count(*)
FROM (SELECT unnest(services) AS service FROM transformed)
GROUP BY service
