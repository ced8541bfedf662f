WITH texts AS (
    SELECT place_id, brand,
        unnest(['place_name', 'remarks']) AS text_column, unnest([place_name, remarks]) AS original,
        [
            if(length(trim(part, ' ')) >= 4, '(?i)' || regexp_escape(trim(part, ' ')), '[^\s\S]')
            FOR part IN [address.street_name, address.phone_number]
        ] AS secrets
    FROM places
)
SELECT place_id, text_column, brand,
    regexp_matches(original, secrets[1]) AS leaks_street,
    regexp_matches(original, secrets[2]) AS leaks_phone,
    regexp_replace(regexp_replace(original, secrets[1], '***', 'g'), secrets[2], '***', 'g')
        AS redacted_text
FROM texts
WHERE leaks_street OR leaks_phone
