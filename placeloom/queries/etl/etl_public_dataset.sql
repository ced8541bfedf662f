SELECT brand, place_ref, postal_code, province, lat, lon, street_name, house_number, services,
    (max(len(services)) OVER () > 0)::INTEGER AS has_handover_services
FROM transformed
