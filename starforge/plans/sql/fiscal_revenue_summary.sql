-- Revenue, fulfilment and backlog per fiscal year, fiscal quarter and sales region.
SELECT d.fiscal_year, d.fiscal_quarter, c.sales_region,
       CAST(sum(f.net_value) AS DECIMAL(25,2)) AS gross_revenue,
       CAST(sum(f.fulfilled_value) AS DECIMAL(25,2)) AS fulfilled_revenue,
       CAST(sum(f.open_order_value) AS DECIMAL(25,2)) AS backlog_value,
       count(DISTINCT f.sales_order_id) AS order_count, count(DISTINCT f.customer_key) AS active_customers
FROM fct_sales f JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_customer c ON f.customer_key = c.customer_key
WHERE c.is_current
GROUP BY 1, 2, 3
