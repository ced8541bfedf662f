SELECT place_id, brand, address.postal AS postal_code, province, lat, lon,
    (max(len(services)) OVER () > 0)::INTEGER AS has_handover_services,
    list_contains(services, 'pickup')::INTEGER AS has_pickup,
    list_contains(services, 'delivery')::INTEGER AS has_delivery,
    len(services)::INTEGER AS service_flags,
    regexp_replace(address.house_number, '(?s).+', '***') AS house_number,
    regexp_replace(address.phone_number, '(?s).+', '***') AS phone_number,
    regexp_replace(address.street_name, '(?s).+', '***') AS street_name
FROM listings
