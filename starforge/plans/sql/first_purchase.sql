-- Acquisition month and first purchase date per customer key (NULL key is one group).
SELECT f.customer_key, min(d.year_month) AS cohort_month, min(d.calendar_date) AS first_purchase_date
FROM fct_sales f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY f.customer_key
