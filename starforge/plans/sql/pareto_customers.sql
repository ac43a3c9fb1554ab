-- Pareto concentration: customers by descending revenue with cumulative share and the 80% core.
WITH rev AS (
    SELECT customer_id, sum(net_value) AS revenue FROM stg_sales WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING sum(net_value) > 0
),
r AS (
    SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id ASC) AS revenue_rank,
           sum(revenue) OVER (ORDER BY revenue DESC, customer_id ASC ROWS UNBOUNDED PRECEDING) AS running,
           sum(revenue) OVER () AS total
    FROM rev
)
SELECT customer_id, CAST(revenue AS DECIMAL(25,2)) AS revenue, CAST(revenue_rank AS BIGINT) AS revenue_rank,
       CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       (running - revenue) * 100 < total * 80 AS is_core
FROM r
