WITH files AS (
    SELECT source_url, regexp_extract_all(
        ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM closure_files
), records AS (
    SELECT source_url, unnest(records[2:]) AS record FROM files
), fields AS (
    SELECT source_url, list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda f: nullif(IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS f
    FROM records
)
SELECT f[1] AS id, f[2] AS id_rechov, f[3] AS me_k_rechov, f[4] AS ad_k_rechov,
    f[5] AS me_shem_rechov, f[6] AS ad_shem_rechov, f[7] AS tr_from, f[8] AS tr_to,
    f[9] AS t_sug, f[10] AS k_sug, f[11] AS k_sgira, f[12] AS shaot, f[13] AS sw_laila,
    source_url AS bronze_source_url
FROM fields
