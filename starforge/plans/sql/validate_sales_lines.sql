-- Quarantined sales rows with the sorted codes of every rule they break.
WITH k AS (SELECT sales_key, count(*) AS n FROM fct_sales GROUP BY sales_key),
r AS (
    SELECT f.sales_key, f.sales_order_id, f.line_item,
           list_sort(list_distinct(list_filter([
               CASE WHEN f.sales_order_id IS NULL THEN 'missing_order' END,
               CASE WHEN f.net_value IS NULL THEN 'missing_value' END,
               CASE WHEN f.net_value < 0 THEN 'negative_value' END,
               CASE WHEN f.customer_key IS NULL THEN 'unknown_customer' END,
               CASE WHEN f.product_key IS NULL THEN 'unknown_product' END,
               CASE WHEN f.date_key IS NULL THEN 'outside_calendar' END,
               CASE WHEN k.n > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL))) AS reasons
    FROM fct_sales f JOIN k ON f.sales_key = k.sales_key
)
SELECT * FROM r WHERE len(reasons) > 0
