WITH erased AS (
    SELECT place_id, first(erasure_id ORDER BY requested_at, erasure_id) AS erased_by
    FROM erasure_requests
    GROUP BY place_id
)
SELECT place_id, brand, erased_by IS NULL AS in_sensitive,
    if(in_sensitive, address.street_name, NULL) AS address_street,
    if(in_sensitive, address.house_number, NULL) AS address_house, erased_by
FROM places LEFT JOIN erased USING (place_id)
