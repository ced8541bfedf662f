SELECT brand AS brand_data, brand, place_ref,
    coalesce(list_sort([
        e.key || '=' || (e.value ->> '$') FOR e IN map_entries(address) IF e.value IS NOT NULL
    ]), []) AS address_fields,
    postal_code, province, partners
FROM transformed
