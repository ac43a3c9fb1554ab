-- Free stock plus open purchases minus open sales per material, against the reorder point.
WITH headers AS (
    SELECT * FROM vbak QUALIFY row_number() OVER (PARTITION BY vbeln ORDER BY _loaded_at DESC, auart DESC NULLS LAST,
        vkorg DESC NULLS LAST, vtweg DESC NULLS LAST, spart DESC NULLS LAST, kunnr DESC NULLS LAST, erdat DESC NULLS LAST,
        audat DESC NULLS LAST, gbstk DESC NULLS LAST) = 1
),
items AS (
    SELECT * FROM vbap QUALIFY row_number() OVER (PARTITION BY vbeln, posnr ORDER BY _loaded_at DESC, matnr DESC NULLS LAST,
        arktx DESC NULLS LAST, kwmeng DESC NULLS LAST) = 1
),
purchases AS (
    SELECT * FROM ekko QUALIFY row_number() OVER (PARTITION BY ebeln ORDER BY _loaded_at DESC, bsart DESC NULLS LAST,
        ekorg DESC NULLS LAST, ekgrp DESC NULLS LAST, lifnr DESC NULLS LAST, bedat DESC NULLS LAST, statu DESC NULLS LAST,
        loekz DESC NULLS LAST) = 1
),
purchase_items AS (
    SELECT * FROM ekpo QUALIFY row_number() OVER (PARTITION BY ebeln, ebelp ORDER BY _loaded_at DESC, matnr DESC NULLS LAST,
        eindt DESC NULLS LAST, menge DESC NULLS LAST) = 1
),
open_sales AS (
    SELECT matnr, sum(kwmeng) AS quantity FROM headers JOIN items USING (vbeln)
    WHERE auart NOT IN ('ZRE', 'ZCR') AND gbstk IN ('A', 'B') GROUP BY matnr
),
open_purchases AS (
    SELECT matnr, sum(menge) AS quantity FROM purchases JOIN purchase_items USING (ebeln)
    WHERE (loekz IS NULL OR loekz = '') AND statu IN ('1', '5') GROUP BY matnr
),
reserved AS (
    SELECT matnr, sum(bdmng - coalesce(enmng, 0)) AS quantity
    FROM (SELECT * FROM resb QUALIFY row_number() OVER (
              PARTITION BY rsnum, rspos
              ORDER BY _loaded_at DESC, matnr DESC NULLS LAST, werks DESC NULLS LAST, lgort DESC NULLS LAST,
                       bdter DESC NULLS LAST, bdmng DESC NULLS LAST, enmng DESC NULLS LAST, meins DESC NULLS LAST,
                       kzear DESC NULLS LAST, xloek DESC NULLS LAST) = 1)
    WHERE bdmng - coalesce(enmng, 0) > 0 AND kzear IS NOT TRUE AND xloek IS NOT TRUE GROUP BY matnr
),
stock AS (SELECT material_id, sum(quantity_on_hand) AS quantity FROM fct_inventory GROUP BY material_id),
velocity AS (
    SELECT p.material_id, avg(CAST(f.order_quantity AS DOUBLE)) AS m,
           coalesce(stddev_samp(CAST(f.order_quantity AS DOUBLE)), 0) AS s
    FROM fct_sales f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_product p ON f.product_key = p.product_key
    WHERE d.calendar_date >= DATE '2025-08-01' GROUP BY p.material_id
),
plan AS (
    SELECT p.material_id, coalesce(stock.quantity, 0) - coalesce(reserved.quantity, 0) AS available_quantity,
           coalesce(s.quantity, 0) AS open_sales_quantity, coalesce(b.quantity, 0) AS open_purchase_quantity,
           CAST(CASE WHEN m > 0 THEN round(m / 2 + 1.65 * velocity.s * sqrt(2.0), 0) ELSE 0 END AS BIGINT) AS reorder_point
    FROM (SELECT DISTINCT material_id FROM dim_product) p
    LEFT JOIN stock ON stock.material_id = p.material_id LEFT JOIN reserved ON reserved.matnr = p.material_id
    LEFT JOIN open_sales s ON s.matnr = p.material_id LEFT JOIN open_purchases b ON b.matnr = p.material_id
    LEFT JOIN velocity ON velocity.material_id = p.material_id
)
SELECT material_id, available_quantity, open_sales_quantity, open_purchase_quantity,
       available_quantity + open_purchase_quantity - open_sales_quantity AS projected_quantity, reorder_point,
       greatest(reorder_point - (available_quantity + open_purchase_quantity - open_sales_quantity), 0) AS proposed_quantity
FROM plan
