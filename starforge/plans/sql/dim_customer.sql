-- The dim_customer model as stated in warehouse_models.sql.
SELECT * FROM dim_customer
