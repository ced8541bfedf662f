SELECT brand, (delivered_at AT TIME ZONE 'UTC')::DATE AS delivery_day, count(*) AS line_count,
    count(*) FILTER (is_record) AS record_count,
    count(*) FILTER (NOT is_record AND NOT is_blank) AS bad_lines,
    count(*) FILTER (is_record AND postal_code IS NULL) AS missing_postal
FROM brand_lines LEFT JOIN (SELECT line_id, postal_code FROM record_values) USING (line_id)
GROUP BY brand, delivery_day
