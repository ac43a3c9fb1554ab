-- Planned lead time statistics per vendor.
WITH l AS (SELECT vendor_id, CAST(delivery_date - order_date AS INTEGER) AS lead FROM stg_purchase_orders)
SELECT vendor_id, count(*) AS lines, avg(CAST(lead AS DOUBLE)) AS avg_lead_time_days,
       min(lead) AS min_lead_time_days, max(lead) AS max_lead_time_days,
       count(*) FILTER (WHERE lead < 0) AS negative_lines,
       count(*) FILTER (WHERE lead IS NULL) AS missing_lead_lines
FROM l GROUP BY vendor_id
