WITH named AS (
    SELECT feed, feature_index, feature -> '$.attributes' AS attributes,
        count(*) OVER (PARTITION BY feed) AS all_features,
        unnest(IF(len(json_keys(attributes)) > 0, json_keys(attributes), [NULL])) AS member
    FROM used_features
)
SELECT feed, member,
    CASE
        WHEN member IS NULL THEN 'none'
        WHEN json_type(attributes, member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE replace(lower(json_type(attributes, member)), 'varchar', 'string')
    END AS json_type,
    count(*) AS features, count(*) / max(all_features) AS share,
    min(feature_index) AS first_feature_index,
    count(*) FILTER (trim(attributes ->> member, ' ') = '') AS blank_strings
FROM named
GROUP BY ALL
