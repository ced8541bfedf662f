SELECT brand, service, min(delivered_at) AS first_delivered,
    first(line_id ORDER BY delivered_at, line_id) AS first_line_id,
    first(file_name ORDER BY delivered_at, line_id) AS first_file, count(*) AS record_count
FROM (SELECT *, unnest(services) AS service FROM record_values)
GROUP BY brand, service
