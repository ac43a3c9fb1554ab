-- Positions whose balance on the as-of day is below zero.
SELECT material_id, plant, storage_location, quantity_on_hand, stock_value, last_movement_date
FROM fct_inventory WHERE quantity_on_hand < 0
