-- All fifty declared checks over sources, staging models and marts.
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
SELECT 'kna1' AS table_name, 'kunnr' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE kunnr IS NULL) AS failures FROM kna1
UNION ALL
SELECT 'mara' AS table_name, 'matnr' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE matnr IS NULL) AS failures FROM mara
UNION ALL
SELECT 'vbak' AS table_name, 'vbeln' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE vbeln IS NULL) AS failures FROM vbak
UNION ALL
SELECT 'lfa1' AS table_name, 'lifnr' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE lifnr IS NULL) AS failures FROM lfa1
UNION ALL
SELECT 'ekko' AS table_name, 'ebeln' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE ebeln IS NULL) AS failures FROM ekko
UNION ALL
SELECT 'kna1', 'kunnr', 'unique', (SELECT count(*) FROM (SELECT kunnr FROM kna1 WHERE kunnr IS NOT NULL GROUP BY kunnr HAVING count(*) > 1))
UNION ALL
SELECT 'mara', 'matnr', 'unique', (SELECT count(*) FROM (SELECT matnr FROM mara WHERE matnr IS NOT NULL GROUP BY matnr HAVING count(*) > 1))
UNION ALL
SELECT 'vbak', 'vbeln', 'unique', (SELECT count(*) FROM (SELECT vbeln FROM vbak WHERE vbeln IS NOT NULL GROUP BY vbeln HAVING count(*) > 1))
UNION ALL
SELECT 'lfa1', 'lifnr', 'unique', (SELECT count(*) FROM (SELECT lifnr FROM lfa1 WHERE lifnr IS NOT NULL GROUP BY lifnr HAVING count(*) > 1))
UNION ALL
SELECT 'ekko', 'ebeln', 'unique', (SELECT count(*) FROM (SELECT ebeln FROM ekko WHERE ebeln IS NOT NULL GROUP BY ebeln HAVING count(*) > 1))
UNION ALL
SELECT 'vbap' AS table_name, 'vbeln' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE vbeln IS NULL) AS failures FROM vbap
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM stg_customers
UNION ALL
SELECT 'stg_materials' AS table_name, 'material_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE material_id IS NULL) AS failures FROM stg_materials
UNION ALL
SELECT 'stg_vendors' AS table_name, 'vendor_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE vendor_id IS NULL) AS failures FROM stg_vendors
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_key' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE customer_key IS NULL) AS failures FROM dim_customer
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE date_key IS NULL) AS failures FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'calendar_date' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE calendar_date IS NULL) AS failures FROM dim_date
UNION ALL
SELECT 'dim_product' AS table_name, 'product_key' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE product_key IS NULL) AS failures FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'material_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE material_id IS NULL) AS failures FROM dim_product
UNION ALL
SELECT 'dim_vendor' AS table_name, 'vendor_key' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE vendor_key IS NULL) AS failures FROM dim_vendor
UNION ALL
SELECT 'dim_vendor' AS table_name, 'vendor_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE vendor_id IS NULL) AS failures FROM dim_vendor
UNION ALL
SELECT 'fct_sales' AS table_name, 'sales_key' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE sales_key IS NULL) AS failures FROM fct_sales
UNION ALL
SELECT 'fct_purchase_orders' AS table_name, 'purchase_key' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE purchase_key IS NULL) AS failures FROM fct_purchase_orders
UNION ALL
SELECT 'stg_customers', 'customer_id', 'unique', (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
UNION ALL
SELECT 'stg_materials', 'material_id', 'unique', (SELECT count(*) FROM (SELECT material_id FROM stg_materials WHERE material_id IS NOT NULL GROUP BY material_id HAVING count(*) > 1))
UNION ALL
SELECT 'stg_vendors', 'vendor_id', 'unique', (SELECT count(*) FROM (SELECT vendor_id FROM stg_vendors WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1))
UNION ALL
SELECT 'dim_customer', 'customer_key', 'unique', (SELECT count(*) FROM (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1))
UNION ALL
SELECT 'dim_date', 'date_key', 'unique', (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1))
UNION ALL
SELECT 'dim_date', 'calendar_date', 'unique', (SELECT count(*) FROM (SELECT calendar_date FROM dim_date WHERE calendar_date IS NOT NULL GROUP BY calendar_date HAVING count(*) > 1))
UNION ALL
SELECT 'dim_product', 'product_key', 'unique', (SELECT count(*) FROM (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1))
UNION ALL
SELECT 'dim_product', 'material_id', 'unique', (SELECT count(*) FROM (SELECT material_id FROM dim_product WHERE material_id IS NOT NULL GROUP BY material_id HAVING count(*) > 1))
UNION ALL
SELECT 'dim_vendor', 'vendor_key', 'unique', (SELECT count(*) FROM (SELECT vendor_key FROM dim_vendor WHERE vendor_key IS NOT NULL GROUP BY vendor_key HAVING count(*) > 1))
UNION ALL
SELECT 'dim_vendor', 'vendor_id', 'unique', (SELECT count(*) FROM (SELECT vendor_id FROM dim_vendor WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1))
UNION ALL
SELECT 'fct_sales', 'sales_key', 'unique', (SELECT count(*) FROM (SELECT sales_key FROM fct_sales WHERE sales_key IS NOT NULL GROUP BY sales_key HAVING count(*) > 1))
UNION ALL
SELECT 'fct_purchase_orders', 'purchase_key', 'unique', (SELECT count(*) FROM (SELECT purchase_key FROM fct_purchase_orders WHERE purchase_key IS NOT NULL GROUP BY purchase_key HAVING count(*) > 1))
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_name' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE customer_name IS NULL) AS failures FROM stg_customers
UNION ALL
SELECT 'stg_customers' AS table_name, 'country_code' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE country_code IS NULL) AS failures FROM stg_customers
UNION ALL
SELECT 'stg_materials' AS table_name, 'material_type' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE material_type IS NULL) AS failures FROM stg_materials
UNION ALL
SELECT 'stg_sales' AS table_name, 'sales_order_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE sales_order_id IS NULL) AS failures FROM stg_sales
UNION ALL
SELECT 'stg_sales' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM stg_sales
UNION ALL
SELECT 'stg_sales' AS table_name, 'net_value' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE net_value IS NULL) AS failures FROM stg_sales
UNION ALL
SELECT 'stg_purchase_orders' AS table_name, 'po_number' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE po_number IS NULL) AS failures FROM stg_purchase_orders
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM dim_customer
UNION ALL
SELECT 'fct_sales' AS table_name, 'net_value' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE net_value IS NULL) AS failures FROM fct_sales
UNION ALL
SELECT 'stg_materials', 'material_type', 'accepted_values', (SELECT count(DISTINCT material_type) FROM stg_materials WHERE material_type IS NOT NULL AND material_type NOT IN ('FERT', 'HALB', 'ROH', 'HIBE', 'DIEN', 'NLAG'))
UNION ALL
SELECT 'fct_sales', 'customer_key', 'relationships', (SELECT count(*) FROM fct_sales x WHERE x.customer_key IS NOT NULL AND x.customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL))
UNION ALL
SELECT 'fct_sales', 'product_key', 'relationships', (SELECT count(*) FROM fct_sales x WHERE x.product_key IS NOT NULL AND x.product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL))
UNION ALL
SELECT 'fct_purchase_orders', 'vendor_key', 'relationships', (SELECT count(*) FROM fct_purchase_orders x WHERE x.vendor_key IS NOT NULL AND x.vendor_key NOT IN (SELECT vendor_key FROM dim_vendor WHERE vendor_key IS NOT NULL))
UNION ALL
SELECT 'fct_sales', NULL, 'assert_no_orphan_sales', (SELECT count(*) FROM fct_sales f WHERE f.customer_key IS NOT NULL AND f.customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL))
UNION ALL
SELECT 'fct_sales', NULL, 'assert_positive_net_value', (SELECT count(*) FROM fct_sales WHERE net_value < 0)
) t
