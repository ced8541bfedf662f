SELECT l.file_name, l.brand, count(*) AS line_count,
    count(*) FILTER (NOT is_record AND NOT is_blank) AS bad_lines,
    count(t.line_id) AS record_count,
    count(t.line_id) - count(DISTINCT t.line_text) AS repeated_records,
    count(t.line_id) - count(postal_code) AS missing_postal,
    count(province) AS mapped_records,
    count(province) / nullif(count(t.line_id), 0) AS mapped_share
FROM brand_lines l
LEFT JOIN transformed t ON l.line_id = t.line_id
GROUP BY l.file_name, l.brand
