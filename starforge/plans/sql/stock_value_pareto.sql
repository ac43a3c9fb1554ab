-- ABC classes of stock positions by cumulative share of positive stock value.
WITH p AS (SELECT material_id, plant, storage_location, stock_value FROM fct_inventory WHERE stock_value > 0),
r AS (
    SELECT *, sum(stock_value) OVER (ORDER BY stock_value DESC, material_id ASC NULLS FIRST,
                                     plant ASC NULLS FIRST, storage_location ASC NULLS FIRST
                                     ROWS UNBOUNDED PRECEDING) AS running,
           sum(stock_value) OVER () AS total
    FROM p
)
SELECT material_id, plant, storage_location, stock_value,
       CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (running - stock_value) * 100 < total * 80 THEN 'A'
            WHEN (running - stock_value) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS value_class
FROM r
