SELECT parent_key, field_key, json_kind, count(*) AS record_count,
    count(DISTINCT file_name) AS file_count, count(DISTINCT brand)::INTEGER AS brand_count,
    min(delivered_at) AS first_delivered,
    count(nullif(json_kind, 'null')) OVER (PARTITION BY parent_key, field_key) > 1 AS is_conflicting
FROM record_fields
GROUP BY parent_key, field_key, json_kind
