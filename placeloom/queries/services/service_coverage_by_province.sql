WITH found AS (SELECT list_distinct(flatten(list(services))) FROM listings)
SELECT brand, province_label AS province, service, count(*) AS place_count,
    count(handover_services) AS reporting_count,
    count(*) FILTER (list_contains(services, service)) AS offering_count,
    offering_count / nullif(reporting_count, 0) AS offering_share
FROM (SELECT *, unnest((FROM found)) AS service FROM listings)
GROUP BY brand, province_label, service
