WITH parts AS (
    SELECT *, feature -> '$.attributes' AS a,
        IF(coalesce(feature ->> '$.geometry', '') IN ('', '{}', '[]'),
            json_extract(feature, '$.geom'), json_extract(feature, '$.geometry')) AS g
    FROM used_features
    WHERE feed = 'segments'
)
SELECT feature_index, page_number, result_offset,
    coalesce(a ->> 'oid_rechov', a ->> 'OID_RECHOV') AS oid_rechov,
    coalesce(a ->> 'k_rechov', a ->> 'K_RECHOV', oid_rechov) AS k_rechov,
    coalesce(a ->> 't_shem_rechov', a ->> 'T_SHEM_RECHOV', a ->> 't_rechov', a ->> 'T_RECHOV',
        a ->> 'shem_rechov') AS t_shem_rechov,
    coalesce(a ->> 't_rechov', a ->> 'T_RECHOV') AS t_rechov,
    coalesce(a ->> 'shem_angli', a ->> 'SHEM_ANGLI') AS shem_angli,
    coalesce(a ->> 'left_from', a ->> 'LEFT_FROM') AS left_from,
    coalesce(a ->> 'left_to', a ->> 'LEFT_TO') AS left_to,
    coalesce(a ->> 'right_from', a ->> 'RIGHT_FROM') AS right_from,
    coalesce(a ->> 'right_to', a ->> 'RIGHT_TO') AS right_to,
    coalesce(a ->> 'ms_merechov', a ->> 'MS_MERECHOV') AS ms_merechov,
    coalesce(a ->> 'ms_lerechov', a ->> 'MS_LERECHOV') AS ms_lerechov,
    coalesce(a ->> 'UniqueId', a ->> 'uniqueid', a ->> 'UNIQUEID') AS unique_id,
    coalesce(a ->> 'date_import', a ->> 'DATE_IMPORT') AS date_import_raw,
    coalesce(a ->> 'Shape_Length', a ->> 'shape_length', a ->> 'SHAPE_LENGTH') AS shape_length,
    IF(json_type(g) = 'OBJECT', g::VARCHAR, '{}') AS geometry_json,
    coalesce(nullif((g -> '$.paths')::VARCHAR, 'null'), '[]') AS paths_json,
    coalesce(nullif(a::VARCHAR, 'null'), '{}') AS attributes_json
FROM parts
