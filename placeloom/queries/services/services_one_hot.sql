WITH found AS (SELECT list_distinct(flatten(list(services))) FROM listings)
SELECT place_id, 'has_' || service AS column_name, list_contains(services, service)::INTEGER AS flag
FROM (SELECT place_id, services, unnest((FROM found)) AS service FROM listings)
