SELECT closure_id, affected_date, street_signature FROM silver_closures_daily
