SELECT business_id, feature_index, object_id, business_k_rechov, business_usage, street_name_raw,
    street_signature, house_number, house_number_int, requires_license, holder_name,
    holder_identifier, date_import_ts, established_ts, x_coord, y_coord, shetach,
    IF(trim(holder_name, ' ') != '', holder_name,
        business_usage || ' - ' || street_name_raw || ' ' || coalesce(house_number, '')
            || ' (ID: ' || business_id || ')') AS business_display_name,
    geometry_json
FROM eligible_versions
WHERE preference = 1
