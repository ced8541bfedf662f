SELECT lower(spelling) AS service, 'has_' || lower(spelling) AS column_name,
    list(DISTINCT spelling ORDER BY spelling) AS spellings, count(DISTINCT place_id) AS place_count,
    count(DISTINCT brand)::INTEGER AS brand_count,
    count(DISTINCT place_id) / (SELECT count(*) FROM places) AS place_share
FROM (SELECT place_id, brand, unnest(handover_services) AS spelling FROM places)
WHERE spelling <> ''
GROUP BY lower(spelling)
