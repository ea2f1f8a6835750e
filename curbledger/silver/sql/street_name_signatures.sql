WITH names AS (
    SELECT unnest([me_shem_rechov, ad_shem_rechov]) AS name FROM street_closures
    UNION ALL
    SELECT unnest([t_shem_rechov, t_rechov]) FROM street_segments
    UNION ALL
    SELECT try_cast(attributes_json AS JSON) ->> 'shem_rechov' FROM business_features
)
SELECT name AS street_name_raw,
    coalesce(array_to_string(list_sort(list_filter(
        regexp_extract_all(name, '[א-ת0-9]+'),
        lambda word: word NOT IN ('הרב', 'פרופ', 'פרופסור', 'דר', 'דוקטור', 'הנשיא')
    )), ' '), '') AS street_signature,
    count(*) AS uses
FROM names
WHERE name IS NOT NULL
GROUP BY name
