WITH documents AS (
    SELECT feature_index,
        try_cast(attributes_json AS JSON) AS a, try_cast(geometry_json AS JSON) AS g
    FROM business_features
), parsed AS (
    SELECT *, a ->> 'shem_rechov' AS street_name_raw, trim(a ->> 'date_import', ' ') AS imported,
        list_transform([a ->> 'k_rechov', a ->> 'sw_taun_rishui', a ->> 'tr_hakama'], lambda t:
            IF(regexp_full_match(t, '\s*[+-]?\d+\s*'), try_cast(t AS BIGINT), NULL)) AS integers,
        list_transform([g ->> 'x', a ->> 'x_coord', g ->> 'y', a ->> 'y_coord'], lambda t:
            IF(isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL)) AS ordinates
    FROM documents
)
SELECT feature_index, a ->> 'id_esek' AS business_id, a ->> 'OBJECTID' AS object_id,
    integers[1] AS business_k_rechov, a ->> 'shimush' AS business_usage, street_name_raw,
    coalesce(street_signature, '') AS street_signature, a ->> 'ms_bayit' AS house_number,
    try_cast(regexp_extract(house_number, '\d+') AS INT) AS house_number_int,
    try_cast(integers[2] AS INT) AS requires_license,
    a ->> 'shem_machzik_rashi' AS holder_name, a ->> 'ms_mezahe_machzik_rashi' AS holder_identifier,
    IF(regexp_full_match(imported, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d'),
        try_strptime(imported, '%d/%m/%Y %H:%M:%S'), NULL) AS date_import_ts,
    try(epoch_ms(integers[3])) AS established_ts,
    coalesce(ordinates[1], ordinates[2]) AS x_coord,
    coalesce(ordinates[3], ordinates[4]) AS y_coord,
    greatest(0, try_cast(regexp_replace(a ->> 'shetach', '[^0-9.-]', '', 'g') AS DOUBLE)) AS shetach
FROM parsed LEFT JOIN street_name_signatures USING (street_name_raw)
