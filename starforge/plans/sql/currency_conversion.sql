-- Each sales line at the latest average rate on or before its order day.
WITH rates AS (
    SELECT fcurr, gdatu, ukurs FROM tcurr
    WHERE kurst = 'M' AND tcurr.tcurr = 'EUR' AND ukurs > 0
    QUALIFY row_number() OVER (PARTITION BY fcurr, gdatu ORDER BY _loaded_at DESC, ukurs DESC) = 1
),
lines AS (
    SELECT d.year_month, c.sales_region, c.customer_segment, p.material_type_desc AS product_type,
           f.net_value, f.fulfilled_value, f.open_order_value, f.currency, d.calendar_date
    FROM fct_sales f
    JOIN dim_date d ON f.date_key = d.date_key
    JOIN dim_customer c ON f.customer_key = c.customer_key
    JOIN dim_product p ON f.product_key = p.product_key
    WHERE c.is_current
),
rated AS (
    SELECT l.*, CASE WHEN l.currency = 'EUR' THEN 1 ELSE r.ukurs END AS rate
    FROM lines l ASOF LEFT JOIN rates r ON l.currency = r.fcurr AND l.calendar_date >= r.gdatu
)
SELECT year_month, sales_region, customer_segment, product_type, count(*) AS lines,
       count(*) FILTER (WHERE rate IS NULL) AS unconverted_lines,
       CAST(round(sum(CAST(net_value AS DECIMAL(19,2)) * CAST(rate AS DECIMAL(15,8))), 2) AS DECIMAL(30,2)) AS gross_revenue,
       CAST(round(sum(CAST(fulfilled_value AS DECIMAL(19,2)) * CAST(rate AS DECIMAL(15,8))), 2) AS DECIMAL(30,2)) AS fulfilled_revenue,
       CAST(round(sum(CAST(open_order_value AS DECIMAL(19,2)) * CAST(rate AS DECIMAL(15,8))), 2) AS DECIMAL(30,2)) AS backlog_value
FROM rated
GROUP BY 1, 2, 3, 4
