-- The stg_purchase_orders model as stated in warehouse_models.sql.
SELECT * FROM stg_purchase_orders
