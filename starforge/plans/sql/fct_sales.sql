-- The fct_sales model as stated in warehouse_models.sql.
SELECT * FROM fct_sales
