WITH counted AS (
    SELECT coalesce(brand, 'ALL') AS brand, coalesce(province_label, 'ALL') AS province,
        count(*) AS place_count, count(*) - count(address.postal) AS missing_postal,
        count(*) - count(lat + lon) AS missing_coordinates
    FROM listings
    GROUP BY CUBE (listings.brand, province_label)
    HAVING count(*) > 0
)
SELECT c.*, c.place_count / total.place_count AS brand_share
FROM counted c JOIN counted total ON total.province = c.province AND total.brand = 'ALL'
