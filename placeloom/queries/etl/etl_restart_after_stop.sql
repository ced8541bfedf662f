SELECT unnest(['public', 'sensitive']) AS dataset, brand, count(*) AS row_count,
    count(DISTINCT place_ref) AS place_refs, count(postal_code) AS with_postal
FROM record_values
GROUP BY brand
