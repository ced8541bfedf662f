SELECT line_id, brand, lat_key, lon_key, lat, lon,
    (doc ->> 'geoCoordinates') IS NOT NULL AND (lat_key IS NULL OR lon_key IS NULL) AS original_kept
FROM record_values
