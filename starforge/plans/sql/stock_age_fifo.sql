-- Each receipt keeps what newer receipts leave of the stock on hand.
WITH moves AS (
    SELECT matnr, werks, lgort, budat, CASE WHEN shkzg = 'S' THEN menge ELSE -menge END AS qty
    FROM movements WHERE budat <= DATE '2026-08-01'
),
stock AS (
    SELECT matnr, werks, lgort, sum(qty) AS on_hand FROM moves GROUP BY ALL HAVING sum(qty) > 0
),
receipts AS (
    SELECT *, sum(qty) OVER (PARTITION BY matnr, werks, lgort ORDER BY budat DESC, qty
                             ROWS UNBOUNDED PRECEDING) - qty AS newer
    FROM moves WHERE qty > 0
),
kept AS (
    SELECT r.matnr, r.werks, r.lgort, r.budat, s.on_hand, least(r.qty, s.on_hand - r.newer) AS qty,
           DATE '2026-08-01' - r.budat AS age
    FROM receipts r JOIN stock s ON r.matnr = s.matnr AND r.werks = s.werks AND r.lgort IS NOT DISTINCT FROM s.lgort
    WHERE s.on_hand > r.newer
)
SELECT matnr AS material_id, werks AS plant, lgort AS storage_location, any_value(on_hand) AS quantity_on_hand,
       coalesce(sum(qty) FILTER (WHERE age <= 90), 0) AS qty_to_90,
       coalesce(sum(qty) FILTER (WHERE age BETWEEN 91 AND 180), 0) AS qty_91_to_180,
       coalesce(sum(qty) FILTER (WHERE age BETWEEN 181 AND 365), 0) AS qty_181_to_365,
       coalesce(sum(qty) FILTER (WHERE age > 365), 0) AS qty_over_365, min(budat) AS oldest_receipt_date
FROM kept GROUP BY 1, 2, 3
