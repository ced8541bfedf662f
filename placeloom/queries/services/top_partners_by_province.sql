WITH pairs AS (
    SELECT province_label AS province, brand, unnest(partners) AS partner,
        count(*) OVER (PARTITION BY province_label) AS total
    FROM listings
)
SELECT province,
    (row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, partner))::INTEGER AS rank_no,
    partner, count(*) AS place_count, count(DISTINCT brand)::INTEGER AS brand_count,
    count(*) / total AS place_share
FROM pairs
GROUP BY province, partner, total
QUALIFY rank_no <= 5
