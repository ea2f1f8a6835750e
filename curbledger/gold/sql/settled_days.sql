SELECT * FROM silver_closures_daily WHERE year(affected_date) = 2023
