-- The dim_product model as stated in warehouse_models.sql.
SELECT * FROM dim_product
