WITH baskets AS (SELECT services FROM listings WHERE len(services) > 0),
subsets AS (
    SELECT list_filter(services, lambda s, i: (bits >> (i - 1)) & 1 = 1) AS members,
        count(*) AS place_count, count(*) / (SELECT count(*) FROM baskets) AS support
    FROM (SELECT services, unnest(range(1, 1 << len(services))) AS bits FROM baskets)
    GROUP BY members
)
SELECT array_to_string(b.members, '|') AS bundle, len(b.members)::INTEGER AS bundle_size,
    b.place_count, b.support, b.support / product(single.support) AS lift
FROM (SELECT *, unnest(members) AS service FROM subsets) b
JOIN subsets single ON single.members = [b.service]
WHERE len(b.members) > 1 AND b.place_count * 100 >= (SELECT count(*) FROM baskets)
GROUP BY b.members, b.place_count, b.support
