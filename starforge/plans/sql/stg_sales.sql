-- The stg_sales model as stated in warehouse_models.sql.
SELECT * FROM stg_sales
