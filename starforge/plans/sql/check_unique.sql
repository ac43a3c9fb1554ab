-- Every repeated value of each column declared unique.
SELECT 'kna1' AS table_name, 'kunnr' AS column_name, CAST(kunnr AS VARCHAR) AS value, count(*) AS occurrences FROM kna1 WHERE kunnr IS NOT NULL GROUP BY kunnr HAVING count(*) > 1
UNION ALL
SELECT 'mara' AS table_name, 'matnr' AS column_name, CAST(matnr AS VARCHAR) AS value, count(*) AS occurrences FROM mara WHERE matnr IS NOT NULL GROUP BY matnr HAVING count(*) > 1
UNION ALL
SELECT 'vbak' AS table_name, 'vbeln' AS column_name, CAST(vbeln AS VARCHAR) AS value, count(*) AS occurrences FROM vbak WHERE vbeln IS NOT NULL GROUP BY vbeln HAVING count(*) > 1
UNION ALL
SELECT 'lfa1' AS table_name, 'lifnr' AS column_name, CAST(lifnr AS VARCHAR) AS value, count(*) AS occurrences FROM lfa1 WHERE lifnr IS NOT NULL GROUP BY lifnr HAVING count(*) > 1
UNION ALL
SELECT 'ekko' AS table_name, 'ebeln' AS column_name, CAST(ebeln AS VARCHAR) AS value, count(*) AS occurrences FROM ekko WHERE ebeln IS NOT NULL GROUP BY ebeln HAVING count(*) > 1
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_materials' AS table_name, 'material_id' AS column_name, CAST(material_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_materials WHERE material_id IS NOT NULL GROUP BY material_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_vendors' AS table_name, 'vendor_id' AS column_name, CAST(vendor_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_vendors WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_key' AS column_name, CAST(customer_key AS VARCHAR) AS value, count(*) AS occurrences FROM dim_customer WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, CAST(date_key AS VARCHAR) AS value, count(*) AS occurrences FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_date' AS table_name, 'calendar_date' AS column_name, strftime(calendar_date, '%Y-%m-%d') AS value, count(*) AS occurrences FROM dim_date WHERE calendar_date IS NOT NULL GROUP BY calendar_date HAVING count(*) > 1
UNION ALL
SELECT 'dim_product' AS table_name, 'product_key' AS column_name, CAST(product_key AS VARCHAR) AS value, count(*) AS occurrences FROM dim_product WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_product' AS table_name, 'material_id' AS column_name, CAST(material_id AS VARCHAR) AS value, count(*) AS occurrences FROM dim_product WHERE material_id IS NOT NULL GROUP BY material_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_vendor' AS table_name, 'vendor_key' AS column_name, CAST(vendor_key AS VARCHAR) AS value, count(*) AS occurrences FROM dim_vendor WHERE vendor_key IS NOT NULL GROUP BY vendor_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_vendor' AS table_name, 'vendor_id' AS column_name, CAST(vendor_id AS VARCHAR) AS value, count(*) AS occurrences FROM dim_vendor WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_sales' AS table_name, 'sales_key' AS column_name, CAST(sales_key AS VARCHAR) AS value, count(*) AS occurrences FROM fct_sales WHERE sales_key IS NOT NULL GROUP BY sales_key HAVING count(*) > 1
UNION ALL
SELECT 'fct_purchase_orders' AS table_name, 'purchase_key' AS column_name, CAST(purchase_key AS VARCHAR) AS value, count(*) AS occurrences FROM fct_purchase_orders WHERE purchase_key IS NOT NULL GROUP BY purchase_key HAVING count(*) > 1
