-- Distinct customers, orders, lines and value per order month of the staged sales lines.
SELECT strftime(order_date, '%Y-%m') AS year_month,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT sales_order_id) AS orders,
       count(*) AS lines, CAST(sum(net_value) AS DECIMAL(25,2)) AS net_value
FROM stg_sales GROUP BY 1
