-- Share of each first-purchase cohort active n months later, with a rolling mean over cohorts.
WITH act AS (
    SELECT DISTINCT f.customer_key, d.year_month
    FROM fct_sales f JOIN dim_date d ON f.date_key = d.date_key
    WHERE f.customer_key IS NOT NULL
),
fp AS (SELECT customer_key, min(year_month) AS cohort_month FROM act GROUP BY customer_key),
cells AS (
    SELECT fp.cohort_month,
           CAST((CAST(left(a.year_month, 4) AS INTEGER) - CAST(left(fp.cohort_month, 4) AS INTEGER)) * 12
                + CAST(right(a.year_month, 2) AS INTEGER) - CAST(right(fp.cohort_month, 2) AS INTEGER) AS INTEGER)
               AS months_since_first,
           count(DISTINCT a.customer_key) AS active_customers
    FROM fp JOIN act a ON fp.customer_key = a.customer_key
    GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM fp GROUP BY 1),
r AS (
    SELECT c.cohort_month, s.cohort_size, c.months_since_first, c.active_customers,
           CAST(CAST((20000 * c.active_customers + s.cohort_size) // (2 * s.cohort_size) AS DECIMAL(38,0))
                * 0.01 AS DECIMAL(10,2)) AS retention_rate
    FROM cells c JOIN sizes s ON c.cohort_month = s.cohort_month
    WHERE c.months_since_first >= 0
)
SELECT cohort_month, CAST(cohort_size AS BIGINT) AS cohort_size, months_since_first,
       CAST(active_customers AS BIGINT) AS active_customers, retention_rate,
       CAST(avg(retention_rate) OVER (PARTITION BY months_since_first ORDER BY cohort_month
                                      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_avg_retention
FROM r
ORDER BY cohort_month, months_since_first
