SELECT brand, place_ref, place_name, postal_code, province,
    address['streetName'] ->> '$' AS address_street, street_name, services
FROM transformed
WHERE brand IN ('clp', 'dats')
