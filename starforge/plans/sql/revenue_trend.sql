-- Monthly revenue per region, segment and product type; look-backs count rows of the series.
-- Percentages are exact and rounded half up: computed on integer cents.
WITH star AS (
    SELECT d.calendar_year, d.calendar_month, d.year_month, d.fiscal_year, d.fiscal_quarter,
           c.sales_region, c.customer_segment, p.material_type_desc AS product_type,
           f.sales_order_id, f.customer_key, f.net_value, f.fulfilled_value, f.open_order_value,
           f.unit_price, f.order_quantity
    FROM fct_sales f
    JOIN dim_date d ON f.date_key = d.date_key
    JOIN dim_customer c ON f.customer_key = c.customer_key
    JOIN dim_product p ON f.product_key = p.product_key
    WHERE c.is_current
),
m AS (
    SELECT calendar_year, calendar_month, year_month, fiscal_year, fiscal_quarter, sales_region,
           customer_segment, product_type,
           count(DISTINCT sales_order_id) AS order_count, count(DISTINCT customer_key) AS active_customers,
           sum(net_value) AS gross_revenue, sum(fulfilled_value) AS fulfilled_revenue,
           sum(open_order_value) AS backlog_value, avg(unit_price) AS avg_unit_price,
           sum(order_quantity) AS total_quantity
    FROM star
    GROUP BY calendar_year, calendar_month, year_month, fiscal_year, fiscal_quarter, sales_region,
             customer_segment, product_type
),
w AS (
    SELECT *,
           lag(gross_revenue, 12) OVER s AS revenue_prior_year,
           avg(gross_revenue) OVER (s ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS revenue_3m_avg,
           avg(gross_revenue) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS revenue_12m_avg,
           sum(gross_revenue) OVER (PARTITION BY sales_region, customer_segment, product_type, calendar_year
                                    ORDER BY calendar_month ROWS UNBOUNDED PRECEDING) AS ytd_revenue,
           rank() OVER (PARTITION BY calendar_year, calendar_month
                        ORDER BY gross_revenue DESC NULLS FIRST) AS revenue_rank,
           sum(gross_revenue) OVER (PARTITION BY calendar_year, calendar_month) AS month_total
    FROM m
    WINDOW s AS (PARTITION BY sales_region, customer_segment, product_type
                 ORDER BY calendar_year, calendar_month)
),
cents AS (
    SELECT *,
           CAST((gross_revenue - revenue_prior_year) * 100 AS HUGEINT) AS g_n,
           CAST(revenue_prior_year * 100 AS HUGEINT) AS g_d,
           CAST(gross_revenue * 100 AS HUGEINT) AS s_n,
           CAST(month_total * 100 AS HUGEINT) AS s_d
    FROM w
)
SELECT calendar_year, calendar_month, year_month, fiscal_year, fiscal_quarter, sales_region,
       customer_segment, product_type, order_count, active_customers,
       CAST(gross_revenue AS DECIMAL(25,2)) AS gross_revenue,
       CAST(fulfilled_revenue AS DECIMAL(25,2)) AS fulfilled_revenue,
       CAST(backlog_value AS DECIMAL(25,2)) AS backlog_value, avg_unit_price,
       CAST(total_quantity AS DECIMAL(25,3)) AS total_quantity,
       CAST(revenue_prior_year AS DECIMAL(25,2)) AS revenue_prior_year,
       CASE WHEN g_d IS NOT NULL AND g_d <> 0 AND g_n IS NOT NULL THEN
            CAST(CAST(sign(g_n) * sign(g_d) * ((20000 * abs(g_n) + abs(g_d)) // (2 * abs(g_d))) AS DECIMAL(38,0))
                 * 0.01 AS DECIMAL(38,2)) END AS yoy_growth_pct,
       CAST(revenue_3m_avg AS DOUBLE) AS revenue_3m_avg,
       CAST(revenue_12m_avg AS DOUBLE) AS revenue_12m_avg,
       CAST(ytd_revenue AS DECIMAL(25,2)) AS ytd_revenue,
       CAST(revenue_rank AS INTEGER) AS revenue_rank,
       CASE WHEN s_d IS NOT NULL AND s_d <> 0 AND s_n IS NOT NULL THEN
            CAST(CAST(sign(s_n) * sign(s_d) * ((20000 * abs(s_n) + abs(s_d)) // (2 * abs(s_d))) AS DECIMAL(38,0))
                 * 0.01 AS DECIMAL(38,2)) END AS revenue_share_pct
FROM cents
ORDER BY calendar_year DESC, calendar_month DESC, gross_revenue DESC NULLS FIRST
