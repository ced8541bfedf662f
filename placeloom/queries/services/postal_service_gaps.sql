WITH presence AS (
    SELECT brand, code, service, province, count(*) AS place_count,
        count(*) FILTER (list_contains(services, service)) AS offering
    FROM (SELECT *, unnest(['pickup', 'delivery']) AS service FROM listings WHERE code IS NOT NULL)
    GROUP BY brand, code, service, province
)
SELECT g.brand, g.code AS postal_number, g.service, g.province, g.place_count,
    coalesce(sum(o.offering), 0)::BIGINT AS other_offering,
    list_sort(list_distinct(list(o.brand))) AS other_brands
FROM presence g
LEFT JOIN presence o ON o.code = g.code AND o.service = g.service AND o.offering > 0
WHERE g.offering = 0
GROUP BY ALL
