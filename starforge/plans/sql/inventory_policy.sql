-- Inventory policy per stock row on 2026-08-01: turnover, cover, safety stock, reorder point,
-- movement class, ABC class by percent rank of value, and the first matching action.
WITH velocity AS (
    SELECT p.material_id, sum(f.order_quantity) AS n, count(f.order_quantity) AS k,
           avg(CAST(f.order_quantity AS DOUBLE)) AS m,
           stddev_samp(CAST(f.order_quantity AS DOUBLE)) AS s
    FROM fct_sales f JOIN dim_date d ON f.date_key = d.date_key
    JOIN dim_product p ON f.product_key = p.product_key
    WHERE d.calendar_date >= DATE '2025-08-01'
    GROUP BY f.product_key, p.material_id
),
base AS (
    SELECT p.material_id, p.material_type_desc, p.product_category, i.plant,
           i.quantity_on_hand AS h, i.stock_value, i.last_movement_date, v.n, v.k, v.m, v.s
    FROM fct_inventory i JOIN dim_product p ON i.product_key = p.product_key
    LEFT JOIN velocity v ON p.material_id = v.material_id
    WHERE i.snapshot_date = DATE '2026-08-01'
),
calc AS (
    SELECT material_id, material_type_desc, product_category, plant, h AS quantity_on_hand, stock_value,
           CAST(DATE '2026-08-01' - last_movement_date AS INTEGER) AS days_since_movement,
           coalesce(m, 0.0) AS avg_monthly_demand, coalesce(s, 0.0) AS demand_variability,
           CAST(CASE WHEN h > 0 AND n > 0 THEN
                CAST(sign(CAST(n * 1000 AS HUGEINT)) * sign(CAST(h * 1000 AS HUGEINT))
                     * ((200 * abs(CAST(n * 1000 AS HUGEINT)) + abs(CAST(h * 1000 AS HUGEINT)))
                        // (2 * abs(CAST(h * 1000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01
                ELSE 0 END AS DECIMAL(20,2)) AS inventory_turnover,
           CAST(CASE WHEN n > 0 THEN sign(h) * ((60 * k * abs(CAST(h * 1000 AS HUGEINT)) + CAST(n * 1000 AS HUGEINT))
                                                // (2 * CAST(n * 1000 AS HUGEINT))) ELSE 999 END AS BIGINT) AS days_of_supply,
           CAST(CASE WHEN s > 0 THEN round(1.65 * s * sqrt(2.0), 0) ELSE 0 END AS BIGINT) AS safety_stock,
           CAST(CASE WHEN m > 0 THEN round(m / 2 + 1.65 * s * sqrt(2.0), 0) ELSE 0 END AS BIGINT) AS reorder_point,
           CASE WHEN DATE '2026-08-01' - last_movement_date > 365 THEN 'Dead Stock'
                WHEN DATE '2026-08-01' - last_movement_date > 180 THEN 'Slow Moving'
                WHEN DATE '2026-08-01' - last_movement_date > 90 THEN 'Moderate'
                ELSE 'Fast Moving' END AS stock_movement_class,
           percent_rank() OVER (ORDER BY stock_value DESC NULLS FIRST) AS value_percentile
    FROM base
)
SELECT *,
       CASE WHEN value_percentile <= 0.2 THEN 'A' WHEN value_percentile <= 0.5 THEN 'B' ELSE 'C' END AS abc_class,
       CASE WHEN stock_movement_class = 'Dead Stock' THEN 'Write-off candidate'
            WHEN days_of_supply > 180 THEN 'Excess - reduce orders'
            WHEN quantity_on_hand <= reorder_point THEN 'Below ROP - reorder'
            WHEN quantity_on_hand <= safety_stock THEN 'Critical - expedite'
            ELSE 'Healthy' END AS action_recommendation
FROM calc
ORDER BY stock_value DESC NULLS FIRST
