SELECT material_a, material_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together / baskets AS support, orders_together / a.orders AS confidence_a_b,
       orders_together / b.orders AS confidence_b_a,
       orders_together * baskets / (a.orders::DOUBLE * b.orders) AS lift
FROM (SELECT x.material_id AS material_a, y.material_id AS material_b, count(DISTINCT x.sales_order_id) AS orders_together
      FROM stg_sales x JOIN stg_sales y ON x.sales_order_id = y.sales_order_id AND x.material_id < y.material_id
      GROUP BY ALL)
JOIN (SELECT material_id, count(DISTINCT sales_order_id) AS orders FROM stg_sales GROUP BY ALL) a ON a.material_id = material_a
JOIN (SELECT material_id, count(DISTINCT sales_order_id) AS orders FROM stg_sales GROUP BY ALL) b ON b.material_id = material_b
CROSS JOIN (SELECT count(DISTINCT sales_order_id) AS baskets FROM stg_sales WHERE material_id IS NOT NULL)
