-- Daily stock balance per position for July 2026, from each position's first movement on.
WITH mv AS (
    SELECT matnr, werks, lgort, budat,
           CASE WHEN shkzg = 'S' THEN menge ELSE -menge END AS q,
           CASE WHEN shkzg = 'S' THEN coalesce(dmbtr, 0) ELSE -coalesce(dmbtr, 0) END AS v
    FROM movements WHERE budat <= DATE '2026-07-31'
),
firsts AS (SELECT matnr, werks, lgort, min(budat) AS first_day FROM mv GROUP BY 1, 2, 3),
days AS (
    SELECT f.matnr, f.werks, f.lgort, CAST(t.d AS DATE) AS snapshot_date
    FROM firsts f, generate_series(TIMESTAMP '2026-07-01', TIMESTAMP '2026-07-31', INTERVAL 1 DAY) AS t(d)
    WHERE CAST(t.d AS DATE) >= f.first_day
)
SELECT d.matnr AS material_id, d.werks AS plant, d.lgort AS storage_location, d.snapshot_date,
       CAST(sum(m.q) AS DECIMAL(15,3)) AS quantity_on_hand,
       CAST(sum(m.v) AS DECIMAL(15,2)) AS stock_value,
       max(m.budat) AS last_movement_date
FROM days d JOIN mv m
  ON m.matnr = d.matnr AND m.werks = d.werks AND m.lgort IS NOT DISTINCT FROM d.lgort
 AND m.budat <= d.snapshot_date
GROUP BY 1, 2, 3, 4
