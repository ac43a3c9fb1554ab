-- Days from business date to UTC load day per raw extract.
SELECT 'kna1' AS source_table, 'erdat' AS business_date_column, count(*) AS rows, count(d) AS dated_rows,
       count(*) FILTER (WHERE d < 0) AS early_rows, count(*) FILTER (WHERE d = 0) AS same_day_rows,
       count(*) FILTER (WHERE d BETWEEN 1 AND 2) AS within_2_days_rows, count(*) FILTER (WHERE d > 7) AS late_7_days_rows,
       count(*) FILTER (WHERE d > 30) AS late_30_days_rows, count(*) FILTER (WHERE d > 365) AS late_365_days_rows,
       avg(CAST(d AS DOUBLE)) AS mean_latency_days, max(d) AS max_latency_days
FROM (SELECT CAST(CAST(timezone('UTC', _loaded_at) AS DATE) - erdat AS INTEGER) AS d FROM kna1) t
UNION ALL
SELECT 'mara' AS source_table, 'laeda' AS business_date_column, count(*) AS rows, count(d) AS dated_rows,
       count(*) FILTER (WHERE d < 0) AS early_rows, count(*) FILTER (WHERE d = 0) AS same_day_rows,
       count(*) FILTER (WHERE d BETWEEN 1 AND 2) AS within_2_days_rows, count(*) FILTER (WHERE d > 7) AS late_7_days_rows,
       count(*) FILTER (WHERE d > 30) AS late_30_days_rows, count(*) FILTER (WHERE d > 365) AS late_365_days_rows,
       avg(CAST(d AS DOUBLE)) AS mean_latency_days, max(d) AS max_latency_days
FROM (SELECT CAST(CAST(timezone('UTC', _loaded_at) AS DATE) - laeda AS INTEGER) AS d FROM mara) t
UNION ALL
SELECT 'lfa1' AS source_table, 'erdat' AS business_date_column, count(*) AS rows, count(d) AS dated_rows,
       count(*) FILTER (WHERE d < 0) AS early_rows, count(*) FILTER (WHERE d = 0) AS same_day_rows,
       count(*) FILTER (WHERE d BETWEEN 1 AND 2) AS within_2_days_rows, count(*) FILTER (WHERE d > 7) AS late_7_days_rows,
       count(*) FILTER (WHERE d > 30) AS late_30_days_rows, count(*) FILTER (WHERE d > 365) AS late_365_days_rows,
       avg(CAST(d AS DOUBLE)) AS mean_latency_days, max(d) AS max_latency_days
FROM (SELECT CAST(CAST(timezone('UTC', _loaded_at) AS DATE) - erdat AS INTEGER) AS d FROM lfa1) t
UNION ALL
SELECT 'vbak' AS source_table, 'erdat' AS business_date_column, count(*) AS rows, count(d) AS dated_rows,
       count(*) FILTER (WHERE d < 0) AS early_rows, count(*) FILTER (WHERE d = 0) AS same_day_rows,
       count(*) FILTER (WHERE d BETWEEN 1 AND 2) AS within_2_days_rows, count(*) FILTER (WHERE d > 7) AS late_7_days_rows,
       count(*) FILTER (WHERE d > 30) AS late_30_days_rows, count(*) FILTER (WHERE d > 365) AS late_365_days_rows,
       avg(CAST(d AS DOUBLE)) AS mean_latency_days, max(d) AS max_latency_days
FROM (SELECT CAST(CAST(timezone('UTC', _loaded_at) AS DATE) - erdat AS INTEGER) AS d FROM vbak) t
UNION ALL
SELECT 'ekko' AS source_table, 'bedat' AS business_date_column, count(*) AS rows, count(d) AS dated_rows,
       count(*) FILTER (WHERE d < 0) AS early_rows, count(*) FILTER (WHERE d = 0) AS same_day_rows,
       count(*) FILTER (WHERE d BETWEEN 1 AND 2) AS within_2_days_rows, count(*) FILTER (WHERE d > 7) AS late_7_days_rows,
       count(*) FILTER (WHERE d > 30) AS late_30_days_rows, count(*) FILTER (WHERE d > 365) AS late_365_days_rows,
       avg(CAST(d AS DOUBLE)) AS mean_latency_days, max(d) AS max_latency_days
FROM (SELECT CAST(CAST(timezone('UTC', _loaded_at) AS DATE) - bedat AS INTEGER) AS d FROM ekko) t
UNION ALL
SELECT 'mseg' AS source_table, 'budat' AS business_date_column, count(*) AS rows, count(d) AS dated_rows,
       count(*) FILTER (WHERE d < 0) AS early_rows, count(*) FILTER (WHERE d = 0) AS same_day_rows,
       count(*) FILTER (WHERE d BETWEEN 1 AND 2) AS within_2_days_rows, count(*) FILTER (WHERE d > 7) AS late_7_days_rows,
       count(*) FILTER (WHERE d > 30) AS late_30_days_rows, count(*) FILTER (WHERE d > 365) AS late_365_days_rows,
       avg(CAST(d AS DOUBLE)) AS mean_latency_days, max(d) AS max_latency_days
FROM (SELECT CAST(CAST(timezone('UTC', _loaded_at) AS DATE) - budat AS INTEGER) AS d FROM mseg) t
