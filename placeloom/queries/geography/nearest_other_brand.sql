WITH least_distances AS (
    SELECT place_id, min(metres) AS least FROM distances WHERE brand <> other_brand GROUP BY ALL
),
winners AS (
    SELECT place_id, min(other_id) AS nearest_place_id,
        arg_min(other_brand, other_id) AS nearest_brand, min(metres) AS metres
    FROM distances JOIN least_distances USING (place_id)
    WHERE brand <> other_brand AND metres <= least + 0.001
    GROUP BY place_id
)
SELECT place_id, brand, nearest_place_id, nearest_brand, metres
FROM listings LEFT JOIN winners USING (place_id)
WHERE is_located
