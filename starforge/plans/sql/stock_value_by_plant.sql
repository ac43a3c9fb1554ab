-- Positions, materials, quantity and value per plant.
SELECT plant, count(*) AS positions, count(DISTINCT material_id) AS materials,
       CAST(sum(quantity_on_hand) AS DECIMAL(25,3)) AS quantity_on_hand,
       CAST(sum(stock_value) AS DECIMAL(25,2)) AS stock_value,
       count(*) FILTER (WHERE quantity_on_hand < 0) AS negative_positions
FROM fct_inventory GROUP BY plant
