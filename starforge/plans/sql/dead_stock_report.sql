-- Positions with stock on hand that have not moved for more than a year.
SELECT material_id, plant, storage_location, quantity_on_hand, stock_value,
       CAST(DATE '2026-08-01' - last_movement_date AS INTEGER) AS days_since_movement
FROM fct_inventory
WHERE quantity_on_hand > 0 AND DATE '2026-08-01' - last_movement_date > 365
