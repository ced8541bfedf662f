WITH both_states AS (
    SELECT brand, address, true AS at_start FROM places
    UNION ALL
    SELECT brand, address, false FROM current_places
)
SELECT brand, coalesce(province, 'Unknown') AS province, count(*) FILTER (at_start) AS start_count,
    count(*) FILTER (NOT at_start) AS end_count, end_count - start_count AS net_change
FROM both_states
LEFT JOIN province_ranges
    ON try_cast(regexp_extract(address.postal, '^ *\+?([0-9]+) *$', 1) AS BIGINT)
        BETWEEN postal_from AND postal_till
GROUP BY brand, province
