SELECT feature_index, page_number, result_offset,
    feature ->> '$.attributes.id_esek' AS business_id,
    coalesce((feature -> '$.attributes')::VARCHAR, '{}') AS attributes_json,
    coalesce((feature -> '$.geometry')::VARCHAR, '{}') AS geometry_json,
    feature::VARCHAR AS feature_json, source_url AS bronze_source_url
FROM used_features
WHERE feed = 'businesses'
