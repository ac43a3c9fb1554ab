-- Final stock balance per position over all counted movements (exact repeats once).
SELECT matnr AS material_id, werks AS plant, lgort AS storage_location,
       CAST(sum(CASE WHEN shkzg = 'S' THEN menge ELSE -menge END) AS DECIMAL(23,3)) AS quantity_on_hand,
       CAST(sum(CASE WHEN shkzg = 'S' THEN coalesce(dmbtr, 0) ELSE -coalesce(dmbtr, 0) END) AS DECIMAL(23,2)) AS stock_value,
       max(budat) AS last_movement_date, count(*) AS movements
FROM movements GROUP BY 1, 2, 3
