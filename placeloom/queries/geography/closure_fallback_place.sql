WITH closed AS (
    SELECT * FROM listings
    WHERE is_located AND place_id IN (
        SELECT place_id FROM usable_closures WHERE DATE '2024-08-05' BETWEEN first_day AND last_day
    )
),
nearest AS (
    SELECT d.place_id, other_id, metres
    FROM distances d
    JOIN closed USING (place_id)
    JOIN listings other ON other.place_id = other_id
    WHERE d.brand = other_brand AND list_has_all(other.services, closed.services)
        AND other_id NOT IN (SELECT place_id FROM closed)
    QUALIFY metres <= min(metres) OVER (PARTITION BY d.place_id) + 0.001
)
SELECT place_id, brand, min(other_id) AS fallback_place_id, min(metres) AS metres
FROM closed LEFT JOIN nearest USING (place_id)
GROUP BY place_id, brand
