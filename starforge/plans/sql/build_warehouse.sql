-- Rows of each of the eleven models.
SELECT 'stg_customers' AS model, 'staging' AS layer, count(*) AS row_count FROM stg_customers
UNION ALL SELECT 'stg_materials', 'staging', count(*) FROM stg_materials
UNION ALL SELECT 'stg_vendors', 'staging', count(*) FROM stg_vendors
UNION ALL SELECT 'stg_sales', 'staging', count(*) FROM stg_sales
UNION ALL SELECT 'stg_purchase_orders', 'staging', count(*) FROM stg_purchase_orders
UNION ALL SELECT 'dim_customer', 'marts', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', 'marts', count(*) FROM dim_product
UNION ALL SELECT 'dim_vendor', 'marts', count(*) FROM dim_vendor
UNION ALL SELECT 'dim_date', 'marts', count(*) FROM dim_date
UNION ALL SELECT 'fct_sales', 'marts', count(*) FROM fct_sales
UNION ALL SELECT 'fct_purchase_orders', 'marts', count(*) FROM fct_purchase_orders
