SELECT line_id, brand, doc ->> 'placeId' AS place_ref, doc ->> 'placeType' AS place_type,
    doc ->> 'isActive' AS is_active, doc ->> 'infoUrl' AS info_url,
    doc ->> 'chargePoints' AS charge_points, doc ->> '$.operator.code' AS operator_code
FROM records
