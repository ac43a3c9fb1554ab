-- The dim_date model as stated in warehouse_models.sql.
SELECT * FROM dim_date
