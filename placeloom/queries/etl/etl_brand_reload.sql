WITH reloaded AS (
    SELECT DISTINCT brand FROM records
    WHERE brand IN ('clp', 'dats', 'cogo') AND delivered_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
)
SELECT unnest(['public', 'sensitive']) AS dataset, brand, coalesce(province, 'Unknown') AS province,
    count(*) AS row_count, sum(len(services))::BIGINT AS service_flags
FROM transformed
WHERE (delivered_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00') = (brand IN (FROM reloaded))
GROUP BY brand, province
