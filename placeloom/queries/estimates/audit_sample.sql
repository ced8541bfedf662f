SELECT place_id, brand, province_label AS province,
    (row_number() OVER (stratum ORDER BY sha256('audit:' || place_id)))::INTEGER AS draw_no,
    count(*) OVER stratum AS stratum_size
FROM listings
WINDOW stratum AS (PARTITION BY brand, province_label)
QUALIFY draw_no <= 20
