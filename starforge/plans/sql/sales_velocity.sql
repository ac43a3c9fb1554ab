-- Trailing-twelve-month demand statistics per product from line quantities.
SELECT f.product_key, p.material_id, count(DISTINCT d.year_month) AS active_months,
       CAST(sum(f.order_quantity) AS DECIMAL(25,3)) AS total_qty_sold_12m,
       avg(CAST(f.order_quantity AS DOUBLE)) AS avg_monthly_qty,
       stddev_samp(CAST(f.order_quantity AS DOUBLE)) AS stddev_monthly_qty
FROM fct_sales f JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_product p ON f.product_key = p.product_key
WHERE d.calendar_date >= DATE '2025-08-01'
GROUP BY 1, 2
