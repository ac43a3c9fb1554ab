-- Fact rows whose measures fall outside their accepted inclusive ranges.
SELECT 'fct_sales' AS table_name, 'order_quantity' AS column_name, sales_key AS row_key, CAST(order_quantity AS VARCHAR) AS value FROM fct_sales WHERE order_quantity < 0 OR order_quantity > 1000000
UNION ALL
SELECT 'fct_sales' AS table_name, 'net_value' AS column_name, sales_key AS row_key, CAST(net_value AS VARCHAR) AS value FROM fct_sales WHERE net_value < 0 OR net_value > 100000000
UNION ALL
SELECT 'fct_purchase_orders' AS table_name, 'order_quantity' AS column_name, purchase_key AS row_key, CAST(order_quantity AS VARCHAR) AS value FROM fct_purchase_orders WHERE order_quantity < 0 OR order_quantity > 1000000
UNION ALL
SELECT 'fct_purchase_orders' AS table_name, 'planned_lead_time_days' AS column_name, purchase_key AS row_key, CAST(planned_lead_time_days AS VARCHAR) AS value FROM fct_purchase_orders WHERE planned_lead_time_days < 0 OR planned_lead_time_days > 365
