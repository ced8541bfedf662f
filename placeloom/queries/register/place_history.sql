WITH states AS (
    SELECT place_id, changed_at, is_removed, brand, place_name, address.postal AS postal,
        to_json([is_removed::VARCHAR, brand, place_name, address.postal])::VARCHAR AS tracked
    FROM images
    QUALIFY row_number() OVER (PARTITION BY place_id, changed_at ORDER BY update_id DESC) = 1
),
versions AS (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY place_id ORDER BY changed_at NULLS FIRST)
)
SELECT place_id, (row_number() OVER in_time)::INTEGER AS version_no, changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_till, is_removed, brand, place_name, postal
FROM versions
WINDOW in_time AS (PARTITION BY place_id ORDER BY changed_at NULLS FIRST)
