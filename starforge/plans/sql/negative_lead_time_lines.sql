-- Purchase lines planned for delivery before they were ordered.
SELECT po_number, po_item, vendor_id, order_date, delivery_date,
       CAST(delivery_date - order_date AS INTEGER) AS lead_time_days
FROM stg_purchase_orders WHERE delivery_date < order_date
