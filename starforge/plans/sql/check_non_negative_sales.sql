-- Sales rows with a negative net value.
SELECT sales_key, sales_order_id, net_value FROM fct_sales WHERE net_value < 0
