WITH files AS (
    SELECT file_name, brand, list(line_text ORDER BY line_text) AS content,
        min(delivered_at) AS arrived
    FROM brand_lines
    GROUP BY ALL
)
SELECT file_name, brand,
    first_value(file_name) OVER (PARTITION BY brand, content ORDER BY arrived, file_name)
        AS original_file,
    len(content) AS line_count
FROM files
QUALIFY file_name <> original_file
