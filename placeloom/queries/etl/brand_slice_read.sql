SELECT place_id, brand AS brand_data, place_name, address.postal AS postal_code, province, lat, lon
FROM listings
WHERE brand IN ('okay', 'spar') AND list_contains(services, 'pickup')
