SELECT line_id, brand, postal_code, province, street_name, house_number,
    list_contains(services, 'pickup')::INTEGER AS has_pickup,
    list_contains(services, 'delivery')::INTEGER AS has_delivery,
    [s FOR s IN services IF s NOT IN ('pickup', 'delivery')] AS other_services
FROM transformed
