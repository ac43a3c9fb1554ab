-- The stg_materials model as stated in warehouse_models.sql.
SELECT * FROM stg_materials
