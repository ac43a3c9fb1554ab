-- Purchasing lines, orders, quantity and spend per vendor, order year and currency.
SELECT vendor_id, CAST(year(order_date) AS INTEGER) AS order_year, currency, count(*) AS lines,
       count(DISTINCT po_number) AS orders, CAST(sum(order_quantity) AS DECIMAL(23,3)) AS quantity,
       CAST(sum(net_value) AS DECIMAL(23,2)) AS spend
FROM stg_purchase_orders GROUP BY 1, 2, 3
