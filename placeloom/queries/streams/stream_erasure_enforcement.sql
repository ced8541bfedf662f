SELECT c.place_id, brand, place_name, update_id, r.place_id IS NULL AS in_sensitive,
    if(in_sensitive, address.street_name, NULL) AS address_street,
    if(in_sensitive, address.house_number, NULL) AS address_house
FROM current_places c
LEFT JOIN (SELECT DISTINCT place_id FROM erasure_requests) r ON r.place_id = c.place_id
