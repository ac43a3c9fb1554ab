-- Rows, distinct rows and distinct document keys of every raw extract.
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows,
       distinct_keys, distinct_rows - distinct_keys AS key_repeats
FROM (
SELECT 'kna1' AS table_name, (SELECT count(*) FROM kna1) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM kna1)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT kunnr FROM kna1)) AS distinct_keys
UNION ALL
SELECT 'mara' AS table_name, (SELECT count(*) FROM mara) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM mara)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT matnr FROM mara)) AS distinct_keys
UNION ALL
SELECT 'lfa1' AS table_name, (SELECT count(*) FROM lfa1) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lfa1)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT lifnr FROM lfa1)) AS distinct_keys
UNION ALL
SELECT 'vbak' AS table_name, (SELECT count(*) FROM vbak) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM vbak)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT vbeln FROM vbak)) AS distinct_keys
UNION ALL
SELECT 'vbap' AS table_name, (SELECT count(*) FROM vbap) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM vbap)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT vbeln, posnr FROM vbap)) AS distinct_keys
UNION ALL
SELECT 'ekko' AS table_name, (SELECT count(*) FROM ekko) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ekko)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT ebeln FROM ekko)) AS distinct_keys
UNION ALL
SELECT 'ekpo' AS table_name, (SELECT count(*) FROM ekpo) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ekpo)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT ebeln, ebelp FROM ekpo)) AS distinct_keys
UNION ALL
SELECT 'mseg' AS table_name, (SELECT count(*) FROM mseg) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM mseg)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT mblnr, mjahr, zeile FROM mseg)) AS distinct_keys
) t
