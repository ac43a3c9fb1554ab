-- Fact foreign keys without a parent row, with the number of child rows per key.
SELECT 'fct_sales.customer_key' AS relation, customer_key AS key_value, count(*) AS child_rows FROM fct_sales WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL) GROUP BY customer_key
UNION ALL
SELECT 'fct_sales.product_key' AS relation, product_key AS key_value, count(*) AS child_rows FROM fct_sales WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL) GROUP BY product_key
UNION ALL
SELECT 'fct_purchase_orders.vendor_key' AS relation, vendor_key AS key_value, count(*) AS child_rows FROM fct_purchase_orders WHERE vendor_key IS NOT NULL AND vendor_key NOT IN (SELECT vendor_key FROM dim_vendor WHERE vendor_key IS NOT NULL) GROUP BY vendor_key
