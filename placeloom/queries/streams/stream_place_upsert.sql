SELECT place_id, update_id, changed_at, is_removed, brand, place_name, handover_services,
    address.postal AS postal,
    regexp_replace(address.street_name, '(?s).+', '***') AS street_name,
    regexp_replace(address.house_number, '(?s).+', '***') AS house_number
FROM applicable_updates
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY changed_at DESC, update_id DESC) = 1
