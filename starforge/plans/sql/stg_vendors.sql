-- The stg_vendors model as stated in warehouse_models.sql.
SELECT * FROM stg_vendors
