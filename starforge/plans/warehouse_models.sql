-- Staging models, dimensions and facts of the warehouse, stated as DuckDB CTEs over the raw
-- extracts (kna1, mara, lfa1, vbak, vbap, ekko, ekpo, mseg). Used as an independent statement
-- of what the Spark jobs compute. Load time 2026-08-01 00:00:00, as-of 2026-08-01, calendar
-- 2020-01-01 .. 2026-12-30.
stg_customers AS (
    SELECT left(kunnr, 10) AS customer_id, left(name1, 100) AS customer_name,
           left(name2, 100) AS customer_name_2, left(land1, 3) AS country_code,
           left(regio, 3) AS region_code, left(ort01, 35) AS city, left(pstlz, 10) AS postal_code,
           left(stras, 60) AS street, left(ktokd, 4) AS account_group, left(brsch, 4) AS industry_code,
           left(spras, 2) AS language_key, erdat AS created_date, loevm AS is_blocked,
           TIMESTAMP '2026-08-01 00:00:00' AS _loaded_at
    FROM kna1 WHERE loevm = false
),
stg_materials AS (
    SELECT left(matnr, 18) AS material_id, left(mtart, 4) AS material_type,
           left(mbrsh, 1) AS industry_sector, left(matkl, 9) AS material_group,
           left(meins, 3) AS base_unit_of_measure, left(bstme, 3) AS order_unit,
           left(gewei, 3) AS weight_unit, CAST(ntgew AS DECIMAL(13,3)) AS net_weight,
           CAST(brgew AS DECIMAL(13,3)) AS gross_weight, left(spart, 2) AS division,
           left(prdha, 18) AS product_hierarchy, ersda AS created_date, laeda AS last_changed_date,
           lvorm AS is_flagged_for_deletion, TIMESTAMP '2026-08-01 00:00:00' AS _loaded_at
    FROM mara WHERE lvorm = false
),
stg_vendors AS (
    SELECT left(lifnr, 10) AS vendor_id, left(name1, 100) AS vendor_name,
           left(name2, 100) AS vendor_name_2, left(land1, 3) AS country_code,
           left(regio, 3) AS region_code, left(ort01, 35) AS city, left(pstlz, 10) AS postal_code,
           left(ktokk, 4) AS account_group, left(brsch, 4) AS industry_code, erdat AS created_date,
           loevm AS is_blocked, sperr AS is_posting_blocked,
           TIMESTAMP '2026-08-01 00:00:00' AS _loaded_at
    FROM lfa1 WHERE loevm = false
),
stg_sales AS (
    SELECT left(h.vbeln, 10) AS sales_order_id, left(i.posnr, 6) AS line_item,
           left(h.auart, 4) AS order_type, left(h.vkorg, 4) AS sales_org,
           left(h.vtweg, 2) AS distribution_channel, left(h.spart, 2) AS division,
           left(h.kunnr, 10) AS customer_id, left(i.matnr, 18) AS material_id,
           h.erdat AS order_date, h.audat AS document_date,
           CAST(i.kwmeng AS DECIMAL(15,3)) AS order_quantity, left(i.vrkme, 3) AS sales_unit,
           CAST(i.netwr AS DECIMAL(15,2)) AS net_value, left(i.waerk, 5) AS currency,
           left(i.werks, 4) AS plant, left(i.lgort, 4) AS storage_location,
           CASE h.gbstk WHEN 'C' THEN 'completed' WHEN 'B' THEN 'partially_processed'
                        WHEN 'A' THEN 'not_processed' ELSE 'unknown' END AS processing_status,
           TIMESTAMP '2026-08-01 00:00:00' AS _loaded_at
    FROM vbak h JOIN vbap i ON h.vbeln = i.vbeln
    WHERE h.auart NOT IN ('ZRE', 'ZCR')
),
stg_purchase_orders AS (
    SELECT left(h.ebeln, 10) AS po_number, left(i.ebelp, 5) AS po_item,
           left(h.bsart, 4) AS document_type, left(h.ekorg, 4) AS purchasing_org,
           left(h.ekgrp, 3) AS purchasing_group, left(h.lifnr, 10) AS vendor_id,
           left(i.matnr, 18) AS material_id, h.bedat AS order_date, i.eindt AS delivery_date,
           CAST(i.menge AS DECIMAL(13,3)) AS order_quantity, left(i.meins, 3) AS unit_of_measure,
           CAST(i.netpr AS DECIMAL(13,2)) AS net_price, CAST(i.netwr AS DECIMAL(13,2)) AS net_value,
           left(i.waers, 5) AS currency, left(i.werks, 4) AS plant, left(i.lgort, 4) AS storage_location,
           CASE h.statu WHEN '5' THEN 'released' WHEN '9' THEN 'completed' WHEN '1' THEN 'created'
                        ELSE 'other' END AS po_status,
           TIMESTAMP '2026-08-01 00:00:00' AS _loaded_at
    FROM ekko h JOIN ekpo i ON h.ebeln = i.ebeln
    WHERE h.loekz IS NULL OR h.loekz = ''
),
customer_versions AS (
    SELECT *, row_number() OVER (
               PARTITION BY customer_id
               ORDER BY created_date ASC NULLS LAST, customer_name ASC NULLS LAST,
                        customer_name_2 ASC NULLS LAST, country_code ASC NULLS LAST,
                        region_code ASC NULLS LAST, city ASC NULLS LAST, postal_code ASC NULLS LAST,
                        street ASC NULLS LAST, account_group ASC NULLS LAST,
                        industry_code ASC NULLS LAST, language_key ASC NULLS LAST) AS version_number
    FROM stg_customers
),
customer_next AS (
    SELECT *, lead(created_date) OVER (PARTITION BY customer_id ORDER BY version_number) AS next_date
    FROM customer_versions
),
dim_customer AS (
    SELECT md5(concat_ws('-', coalesce(CAST(customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                         coalesce(CAST(version_number AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS customer_key,
           customer_id, customer_name, customer_name_2, country_code, region_code, city, postal_code,
           street, account_group, industry_code, language_key,
           created_date AS valid_from,
           coalesce(CAST(next_date - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to,
           next_date IS NULL AS is_current,
           CASE account_group WHEN '0001' THEN 'Domestic' WHEN '0002' THEN 'International'
                WHEN '0003' THEN 'Intercompany' WHEN '0004' THEN 'One-Time' ELSE 'Other' END AS customer_segment,
           CASE WHEN country_code IN ('DE', 'GB', 'FR', 'TR') THEN 'EMEA'
                WHEN country_code IN ('US', 'CA', 'BR') THEN 'Americas'
                WHEN country_code IN ('CN', 'JP', 'AU') THEN 'APAC' ELSE 'Other' END AS sales_region,
           _loaded_at
    FROM customer_next
),
dim_product AS (
    SELECT md5(coalesce(CAST(material_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS product_key,
           material_id, material_type, industry_sector, material_group, base_unit_of_measure,
           order_unit, weight_unit, net_weight, gross_weight, division, product_hierarchy,
           CASE material_type WHEN 'FERT' THEN 'Finished Good' WHEN 'HALB' THEN 'Semi-Finished'
                WHEN 'ROH' THEN 'Raw Material' WHEN 'HIBE' THEN 'Operating Supply'
                WHEN 'DIEN' THEN 'Service' WHEN 'NLAG' THEN 'Non-Stock' ELSE 'Other' END AS material_type_desc,
           left(product_hierarchy, 5) AS product_category,
           left(product_hierarchy, 10) AS product_subcategory,
           product_hierarchy AS product_line,
           CASE WHEN net_weight IS NULL THEN 'Unknown' WHEN net_weight <= 1 THEN 'Light'
                WHEN net_weight <= 10 THEN 'Medium' WHEN net_weight <= 100 THEN 'Heavy'
                ELSE 'Very Heavy' END AS weight_category,
           created_date, last_changed_date,
           CAST(DATE '2026-08-01' - created_date AS INTEGER) AS days_since_creation,
           _loaded_at
    FROM stg_materials
),
dim_vendor AS (
    SELECT md5(coalesce(CAST(vendor_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS vendor_key,
           vendor_id, vendor_name, vendor_name_2, country_code, region_code, city, postal_code,
           account_group, industry_code,
           CASE account_group WHEN '0001' THEN 'Domestic Vendor' WHEN '0002' THEN 'International Vendor'
                WHEN '0003' THEN 'Intercompany' WHEN '0004' THEN 'One-Time Vendor' ELSE 'Other' END AS vendor_segment,
           CASE WHEN country_code IN ('DE', 'GB', 'FR', 'TR') THEN 'EMEA'
                WHEN country_code IN ('US', 'CA', 'MX') THEN 'Americas'
                WHEN country_code IN ('CN', 'JP', 'IN') THEN 'APAC' ELSE 'Other' END AS sourcing_region,
           created_date, _loaded_at
    FROM stg_vendors
),
date_spine AS (
    SELECT CAST(d AS DATE) AS calendar_date
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-12-30', INTERVAL 1 DAY) AS t(d)
),
dim_date AS (
    SELECT calendar_date,
           md5(strftime(calendar_date, '%Y-%m-%d') || ' 00:00:00') AS date_key,
           CAST(year(calendar_date) AS INTEGER) AS calendar_year,
           CAST(quarter(calendar_date) AS INTEGER) AS calendar_quarter,
           CAST(month(calendar_date) AS INTEGER) AS calendar_month,
           CAST(weekofyear(calendar_date) AS INTEGER) AS calendar_week,
           CAST(dayofyear(calendar_date) AS INTEGER) AS day_of_year,
           CAST(dayofweek(calendar_date) AS INTEGER) AS day_of_week,
           strftime(calendar_date, '%Y-%m') AS year_month,
           rpad(strftime(calendar_date, '%B'), 9, ' ') AS month_name,
           rpad(strftime(calendar_date, '%A'), 9, ' ') AS day_name,
           CAST(CASE WHEN month(calendar_date) >= 10 THEN year(calendar_date) + 1
                     ELSE year(calendar_date) END AS INTEGER) AS fiscal_year,
           CAST(CASE WHEN month(calendar_date) >= 10 THEN month(calendar_date) - 9
                     ELSE month(calendar_date) + 3 END AS INTEGER) AS fiscal_month,
           CAST(CASE WHEN month(calendar_date) BETWEEN 10 AND 12 THEN 1
                     WHEN month(calendar_date) BETWEEN 1 AND 3 THEN 2
                     WHEN month(calendar_date) BETWEEN 4 AND 6 THEN 3 ELSE 4 END AS INTEGER) AS fiscal_quarter,
           dayofweek(calendar_date) NOT IN (0, 6) AS is_business_day,
           calendar_date = date_trunc('month', calendar_date) AS is_month_start,
           calendar_date = last_day(calendar_date) AS is_month_end,
           calendar_date = DATE '2026-08-01' AS is_today,
           CAST(DATE '2026-08-01' - calendar_date AS INTEGER) AS days_ago
    FROM date_spine
),
fct_sales AS (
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
    LEFT JOIN dim_product p ON s.material_id = p.material_id
    LEFT JOIN dim_date d ON s.order_date = d.calendar_date
),
fct_purchase_orders AS (
    SELECT md5(concat_ws('-', coalesce(s.po_number, '_dbt_utils_surrogate_key_null_'),
                         coalesce(s.po_item, '_dbt_utils_surrogate_key_null_'))) AS purchase_key,
           v.vendor_key, p.product_key, d.date_key AS order_date_key,
           s.po_number, s.po_item, s.document_type, s.purchasing_org, s.purchasing_group, s.plant,
           s.storage_location, s.po_status, s.order_quantity, s.net_price, s.net_value, s.currency,
           s.delivery_date, s.order_date,
           CAST(s.delivery_date - s.order_date AS INTEGER) AS planned_lead_time_days,
           s._loaded_at
    FROM stg_purchase_orders s
    LEFT JOIN dim_vendor v ON s.vendor_id = v.vendor_id
    LEFT JOIN dim_product p ON s.material_id = p.material_id
    LEFT JOIN dim_date d ON s.order_date = d.calendar_date
),
movements AS (
    SELECT DISTINCT * FROM mseg WHERE shkzg IN ('S', 'H')
),
fct_inventory AS (
    SELECT CASE WHEN EXISTS (SELECT 1 FROM dim_product p WHERE p.material_id = m.matnr)
                THEN md5(m.matnr) END AS product_key,
           m.matnr AS material_id, m.werks AS plant, m.lgort AS storage_location,
           DATE '2026-08-01' AS snapshot_date,
           CAST(sum(CASE WHEN shkzg = 'S' THEN menge ELSE -menge END) AS DECIMAL(15,3)) AS quantity_on_hand,
           CAST(0 AS DECIMAL(15,3)) AS quantity_reserved,
           CAST(sum(CASE WHEN shkzg = 'S' THEN menge ELSE -menge END) AS DECIMAL(15,3)) AS quantity_available,
           CAST(sum(CASE WHEN shkzg = 'S' THEN coalesce(dmbtr, 0) ELSE -coalesce(dmbtr, 0) END) AS DECIMAL(15,2)) AS stock_value,
           max(budat) AS last_movement_date
    FROM movements m
    WHERE budat <= DATE '2026-08-01'
    GROUP BY m.matnr, m.werks, m.lgort
)
