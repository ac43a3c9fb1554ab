-- The stg_customers model as stated in warehouse_models.sql.
SELECT * FROM stg_customers
