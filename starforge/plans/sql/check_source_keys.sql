-- Declared keys of the raw extracts must be present and unique.
SELECT *, failures = 0 AS passed FROM (
SELECT 'kna1' AS table_name, 'kunnr' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE kunnr IS NULL) AS failures FROM kna1
UNION ALL
SELECT 'mara' AS table_name, 'matnr' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE matnr IS NULL) AS failures FROM mara
UNION ALL
SELECT 'vbak' AS table_name, 'vbeln' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE vbeln IS NULL) AS failures FROM vbak
UNION ALL
SELECT 'lfa1' AS table_name, 'lifnr' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE lifnr IS NULL) AS failures FROM lfa1
UNION ALL
SELECT 'ekko' AS table_name, 'ebeln' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE ebeln IS NULL) AS failures FROM ekko
UNION ALL
SELECT 'kna1', 'kunnr', 'unique', (SELECT count(*) FROM (SELECT kunnr FROM kna1 WHERE kunnr IS NOT NULL GROUP BY kunnr HAVING count(*) > 1))
UNION ALL
SELECT 'mara', 'matnr', 'unique', (SELECT count(*) FROM (SELECT matnr FROM mara WHERE matnr IS NOT NULL GROUP BY matnr HAVING count(*) > 1))
UNION ALL
SELECT 'vbak', 'vbeln', 'unique', (SELECT count(*) FROM (SELECT vbeln FROM vbak WHERE vbeln IS NOT NULL GROUP BY vbeln HAVING count(*) > 1))
UNION ALL
SELECT 'lfa1', 'lifnr', 'unique', (SELECT count(*) FROM (SELECT lifnr FROM lfa1 WHERE lifnr IS NOT NULL GROUP BY lifnr HAVING count(*) > 1))
UNION ALL
SELECT 'ekko', 'ebeln', 'unique', (SELECT count(*) FROM (SELECT ebeln FROM ekko WHERE ebeln IS NOT NULL GROUP BY ebeln HAVING count(*) > 1))
UNION ALL
SELECT 'vbap' AS table_name, 'vbeln' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE vbeln IS NULL) AS failures FROM vbap
) t
