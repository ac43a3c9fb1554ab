-- Sales rows whose set customer key is unknown to the customer dimension.
SELECT sales_key, sales_order_id, customer_key FROM fct_sales
WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer)
