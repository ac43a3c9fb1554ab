-- The dim_vendor model as stated in warehouse_models.sql.
SELECT * FROM dim_vendor
