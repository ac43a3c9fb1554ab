-- Sales lines joined to the customer version whose validity covers the order date.
SELECT md5(concat_ws('-', coalesce(s.sales_order_id, '_dbt_utils_surrogate_key_null_'),
                     coalesce(s.line_item, '_dbt_utils_surrogate_key_null_'))) AS sales_key,
       c.customer_key, p.product_key, d.date_key,
       s.sales_order_id, s.line_item, s.order_type, s.sales_org, s.distribution_channel, s.division,
       s.plant, s.storage_location, s.processing_status, s.order_quantity, s.net_value,
       CASE WHEN s.order_quantity <> 0
            THEN CAST(s.net_value AS DOUBLE) / CAST(s.order_quantity AS DOUBLE) END AS unit_price,
       s.currency,
       CAST(CASE WHEN s.processing_status = 'completed' THEN s.net_value ELSE 0 END AS DECIMAL(15,2)) AS fulfilled_value,
       CAST(CASE WHEN s.processing_status IN ('not_processed', 'partially_processed')
                 THEN s.net_value ELSE 0 END AS DECIMAL(15,2)) AS open_order_value,
       s._loaded_at
FROM stg_sales s
LEFT JOIN dim_customer c ON s.customer_id = c.customer_id
     AND s.order_date BETWEEN c.valid_from AND c.valid_to
LEFT JOIN dim_product p ON s.material_id = p.material_id
LEFT JOIN dim_date d ON s.order_date = d.calendar_date
