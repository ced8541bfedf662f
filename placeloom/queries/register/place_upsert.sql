SELECT place_id, brand, place_name, address.postal AS postal, geo_coordinates.latitude AS latitude,
    geo_coordinates.longitude AS longitude, handover_services, update_id
FROM current_places
