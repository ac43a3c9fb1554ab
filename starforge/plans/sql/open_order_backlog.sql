-- Open sales backlog per plant and order month.
SELECT plant, strftime(order_date, '%Y-%m') AS year_month, count(*) AS open_lines,
       count(DISTINCT sales_order_id) AS open_orders, CAST(sum(net_value) AS DECIMAL(25,2)) AS backlog_value
FROM stg_sales WHERE processing_status IN ('not_processed', 'partially_processed')
GROUP BY 1, 2
