-- Stock per position at the last four quarter ends, over all movements known today.
WITH m AS (SELECT DISTINCT * FROM mseg WHERE shkzg IN ('S', 'H')),
days AS (SELECT unnest([DATE '2025-09-30', DATE '2025-12-31', DATE '2026-03-31', DATE '2026-06-30']) AS snapshot_date)
SELECT matnr AS material_id, werks AS plant, lgort AS storage_location, snapshot_date,
       sum(CASE shkzg WHEN 'S' THEN menge ELSE -menge END)::DECIMAL(23,3) AS quantity_on_hand,
       sum(CASE shkzg WHEN 'S' THEN coalesce(dmbtr, 0) ELSE -coalesce(dmbtr, 0) END)::DECIMAL(23,2) AS stock_value,
       max(budat) AS last_movement_date
FROM m JOIN days ON budat <= snapshot_date
GROUP BY ALL
