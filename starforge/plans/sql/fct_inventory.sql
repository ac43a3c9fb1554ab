-- The fct_inventory model as stated in warehouse_models.sql.
SELECT * FROM fct_inventory
