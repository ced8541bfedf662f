WITH groups AS (
    SELECT brand, 'postal' AS detail_level, count(*) AS size FROM listings
    GROUP BY brand, address.postal
    UNION ALL
    SELECT brand, 'cell', count(*) FROM listings
    GROUP BY brand, address.postal, floor(lat * 64), floor(lon * 64)
    UNION ALL
    SELECT brand, 'exact', count(*) FROM listings GROUP BY brand, address.postal, lat, lon
)
SELECT brand, detail_level, sum(size)::BIGINT AS place_count, count(*) AS group_count,
    count(*) FILTER (size = 1) AS alone_count,
    sum(if(size < 5, size, 0))::BIGINT AS under_five_count,
    under_five_count / place_count AS under_five_share
FROM groups
GROUP BY brand, detail_level
