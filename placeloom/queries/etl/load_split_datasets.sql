SELECT 'public' AS dataset, place_id, brand AS brand_data, brand, place_name,
    regexp_replace(address.street_name, '(?s).+', '***') AS street_name,
    regexp_replace(address.house_number, '(?s).+', '***') AS house_number,
    NULL AS address_street, NULL AS address_house
FROM places
UNION ALL
SELECT 'sensitive', place_id, brand, brand, place_name, NULL, NULL,
    address.street_name, address.house_number
FROM places
