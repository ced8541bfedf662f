WITH RECURSIVE pairs AS (SELECT place_id, brand, unnest(partners) AS partner FROM listings),
links AS (SELECT DISTINCT a.partner, b.partner AS other FROM pairs a JOIN pairs b USING (place_id)),
reach (partner, reached) AS (
    SELECT partner, partner FROM links
    UNION
    SELECT reach.partner, links.other FROM reach JOIN links ON links.partner = reach.reached
),
lowest AS (SELECT partner AS reached, min(place_id) AS lowest_id FROM pairs GROUP BY ALL),
networks AS (
    SELECT partner, min(lowest_id) AS network_id FROM reach JOIN lowest USING (reached) GROUP BY ALL
),
members AS (SELECT * FROM pairs JOIN networks USING (partner)),
totals AS (
    SELECT network_id, count(DISTINCT place_id) AS place_count,
        count(DISTINCT partner) AS partner_count, count(DISTINCT brand)::INTEGER AS brand_count
    FROM members
    GROUP BY network_id
)
SELECT DISTINCT place_id, totals.* FROM members JOIN totals USING (network_id)
