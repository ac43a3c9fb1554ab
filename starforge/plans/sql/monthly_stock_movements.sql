-- Receipts, issues and net change per material, plant and posting month.
SELECT matnr AS material_id, werks AS plant, strftime(budat, '%Y-%m') AS year_month,
       CAST(sum(CASE WHEN shkzg = 'S' THEN menge ELSE 0 END) AS DECIMAL(23,3)) AS receipts_qty,
       CAST(sum(CASE WHEN shkzg = 'H' THEN menge ELSE 0 END) AS DECIMAL(23,3)) AS issues_qty,
       CAST(sum(CASE WHEN shkzg = 'S' THEN menge ELSE -menge END) AS DECIMAL(23,3)) AS net_qty,
       count(*) AS movements
FROM movements GROUP BY 1, 2, 3
