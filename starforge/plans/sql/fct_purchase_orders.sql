-- The fct_purchase_orders model as stated in warehouse_models.sql.
SELECT * FROM fct_purchase_orders
