SELECT 'bronze' AS layer, table_name, row_count, NULL::DOUBLE AS total_ils FROM bronze_layer_run
UNION ALL
SELECT split_part(table_name, '_', 1), *
FROM {{rerun_after_stop
    street_closures=newly_landed_closures
    business_features=newly_landed_businesses
    street_segments=ingest_street_segments}}
