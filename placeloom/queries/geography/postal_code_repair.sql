WITH in_cities AS (
    SELECT *, lower(regexp_replace(trim(address.city, ' '), ' +', ' ', 'g')) AS city FROM listings
),
usual AS (
    SELECT city, code, province
    FROM in_cities
    WHERE city <> '' AND code IS NOT NULL
    GROUP BY city, code, province
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY city)
),
damaged AS (
    SELECT place_id, brand, address.postal AS postal, city,
        try_cast(
            regexp_extract(postal, '(?i)^ *(?:BE?[- ]?)?([0-9]+)(?:[.,]0+)? *$', 1) AS BIGINT
        ) AS digits
    FROM in_cities
    WHERE province IS NULL
)
SELECT place_id, brand, postal,
    CASE WHEN r.province IS NOT NULL THEN digits ELSE usual.code END AS repaired_code,
    coalesce(r.province, usual.province) AS province,
    CASE
        WHEN r.province IS NOT NULL THEN 'from_text'
        WHEN usual.code IS NOT NULL THEN 'from_city'
        ELSE 'none'
    END AS method
FROM damaged
LEFT JOIN province_ranges r ON digits BETWEEN postal_from AND postal_till
LEFT JOIN usual USING (city)
