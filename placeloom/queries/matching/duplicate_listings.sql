WITH keyed AS (
    SELECT *, [
        nullif(regexp_replace(trim(lower(part), ' '), ' +', ' ', 'g'), '')
        FOR part IN [address.postal, address.street_name, address.house_number]
    ] AS cleaned
    FROM listings
),
groups AS (
    SELECT brand, cleaned,
        first(place_id ORDER BY lat IS NULL OR lon IS NULL, place_id) AS kept_place_id,
        count(*) AS group_size, list_sort(list_distinct(flatten(list(services)))) AS group_services
    FROM keyed
    WHERE list_count(cleaned) = 3
    GROUP BY brand, cleaned
    HAVING count(*) > 1
)
SELECT place_id, brand, kept_place_id, place_id = kept_place_id AS is_kept, group_size,
    group_services
FROM keyed JOIN groups USING (brand, cleaned)
