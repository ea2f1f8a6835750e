SELECT year(compensation_date)::INT AS compensation_year, business_id, count(*) AS closed_days,
    sum(daily_compensation_ils) AS annual_compensation_ils
FROM {{gold_daily_compensation settled_days=silver_closures_daily}}
GROUP BY ALL
