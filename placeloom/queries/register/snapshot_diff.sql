WITH former_places AS (
    SELECT * FROM images
    WHERE changed_at IS NULL OR changed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY place_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1 AND NOT is_removed
),
compared AS (
    SELECT place_id, o.brand AS old_brand, n.brand AS new_brand,
        CASE WHEN o.brand IS NULL THEN 'added' WHEN n.brand IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
        list_sort(list_distinct([
            if(o.address IS DISTINCT FROM n.address, 'address', NULL),
            if(o.brand IS DISTINCT FROM n.brand, 'brand', NULL),
            if(o.geo_coordinates IS DISTINCT FROM n.geo_coordinates, 'geo_coordinates', NULL),
            if(o.handover_services IS DISTINCT FROM n.handover_services, 'handover_services', NULL),
            if(o.place_name IS DISTINCT FROM n.place_name, 'place_name', NULL),
            if(o.selling_partners IS DISTINCT FROM n.selling_partners, 'selling_partners', NULL),
            if(o.temporary_closures IS DISTINCT FROM n.temporary_closures,
                'temporary_closures', NULL)
        ])) AS differing
    FROM former_places o FULL JOIN current_places n USING (place_id)
)
SELECT place_id, change_kind, old_brand, new_brand,
    if(change_kind = 'changed', differing, []) AS changed_columns
FROM compared
WHERE len(differing) > 0
