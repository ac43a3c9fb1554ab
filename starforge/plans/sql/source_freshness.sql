-- Row count and loader timestamp range of every raw extract.
SELECT 'kna1' AS source_table, count(*) AS row_count, min(_loaded_at) AS min_loaded_at, max(_loaded_at) AS max_loaded_at FROM kna1
UNION ALL
SELECT 'mara' AS source_table, count(*) AS row_count, min(_loaded_at) AS min_loaded_at, max(_loaded_at) AS max_loaded_at FROM mara
UNION ALL
SELECT 'lfa1' AS source_table, count(*) AS row_count, min(_loaded_at) AS min_loaded_at, max(_loaded_at) AS max_loaded_at FROM lfa1
UNION ALL
SELECT 'vbak' AS source_table, count(*) AS row_count, min(_loaded_at) AS min_loaded_at, max(_loaded_at) AS max_loaded_at FROM vbak
UNION ALL
SELECT 'vbap' AS source_table, count(*) AS row_count, min(_loaded_at) AS min_loaded_at, max(_loaded_at) AS max_loaded_at FROM vbap
UNION ALL
SELECT 'ekko' AS source_table, count(*) AS row_count, min(_loaded_at) AS min_loaded_at, max(_loaded_at) AS max_loaded_at FROM ekko
UNION ALL
SELECT 'ekpo' AS source_table, count(*) AS row_count, min(_loaded_at) AS min_loaded_at, max(_loaded_at) AS max_loaded_at FROM ekpo
UNION ALL
SELECT 'mseg' AS source_table, count(*) AS row_count, min(_loaded_at) AS min_loaded_at, max(_loaded_at) AS max_loaded_at FROM mseg
