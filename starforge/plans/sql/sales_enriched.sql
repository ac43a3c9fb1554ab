-- Sales lines with customer, product and calendar attributes; unmatched keys give NULLs.
-- Product rows that share a key collapse to the least row in column order (NULLs first).
WITH prod AS (
    SELECT product_key, material_id, material_type_desc, product_category, weight_category
    FROM (SELECT *, row_number() OVER (
              PARTITION BY product_key
              ORDER BY material_id NULLS FIRST, material_type NULLS FIRST,
                       industry_sector NULLS FIRST, material_group NULLS FIRST,
                       base_unit_of_measure NULLS FIRST, order_unit NULLS FIRST,
                       weight_unit NULLS FIRST, net_weight NULLS FIRST, gross_weight NULLS FIRST,
                       division NULLS FIRST, product_hierarchy NULLS FIRST,
                       material_type_desc NULLS FIRST, product_category NULLS FIRST,
                       product_subcategory NULLS FIRST, product_line NULLS FIRST,
                       weight_category NULLS FIRST, created_date NULLS FIRST,
                       last_changed_date NULLS FIRST, days_since_creation NULLS FIRST,
                       _loaded_at NULLS FIRST) AS rn
          FROM dim_product) t
    WHERE rn = 1
)
SELECT f.sales_key, f.sales_order_id, f.line_item, d.calendar_date, d.year_month, d.fiscal_year,
       d.fiscal_quarter, c.customer_id, c.customer_name, c.customer_segment, c.sales_region,
       p.material_id, p.material_type_desc, p.product_category, p.weight_category,
       f.processing_status, f.order_quantity, f.net_value, f.fulfilled_value, f.open_order_value,
       f.currency
FROM fct_sales f
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN prod p ON f.product_key = p.product_key
LEFT JOIN dim_date d ON f.date_key = d.date_key
