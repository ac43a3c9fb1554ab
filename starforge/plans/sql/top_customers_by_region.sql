-- Ten customers with the highest revenue per sales region and calendar year.
WITH rev AS (
    SELECT c.sales_region, d.calendar_year, c.customer_id, sum(f.net_value) AS revenue
    FROM fct_sales f JOIN dim_date d ON f.date_key = d.date_key
    JOIN dim_customer c ON f.customer_key = c.customer_key
    WHERE c.is_current
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sales_region, calendar_year
                                 ORDER BY revenue DESC NULLS LAST, customer_id ASC NULLS FIRST) AS position
    FROM rev
)
SELECT sales_region, calendar_year, CAST(position AS INTEGER) AS position, customer_id,
       CAST(revenue AS DECIMAL(25,2)) AS revenue
FROM ranked WHERE position <= 10
