WITH streets AS (
    SELECT trim(address.postal, ' ') AS postal,
        regexp_replace(trim(lower(address.street_name), ' '), ' +', ' ', 'g') AS street,
        count(*) AS place_count
    FROM places
    WHERE postal <> '' AND street <> ''
    GROUP BY ALL
)
SELECT a.postal, a.street, a.place_count, b.street AS suggested_street,
    b.place_count AS suggested_count
FROM streets a JOIN streets b ON a.postal = b.postal
WHERE (-b.place_count, b.street) < (-a.place_count, a.street)
    AND list_bool_or([
        left(a.street, i) = left(b.street, i) AND (
            substr(a.street, i + 2) IN (substr(b.street, i + 1), substr(b.street, i + 2))
            OR substr(a.street, i + 1) = substr(b.street, i + 2)
        )
        FOR i IN range(length(a.street) + 1)
    ])
QUALIFY row_number() OVER (
    PARTITION BY a.postal, a.street ORDER BY b.place_count DESC, b.street
) = 1
