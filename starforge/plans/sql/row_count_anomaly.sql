-- Days whose number of sales lines deviates over three sample deviations from the previous 28 days.
WITH days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-07-31', INTERVAL 1 DAY) AS t(d)
),
c AS (
    SELECT days.day, coalesce(n.cnt, 0) AS line_count
    FROM days LEFT JOIN (SELECT order_date, count(*) AS cnt FROM stg_sales GROUP BY 1) n
      ON n.order_date = days.day
),
s AS (
    SELECT day, line_count,
           avg(CAST(line_count AS DOUBLE)) OVER w AS trailing_mean,
           stddev_samp(CAST(line_count AS DOUBLE)) OVER w AS trailing_stddev
    FROM c WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT day, CAST(line_count AS BIGINT) AS line_count, trailing_mean, trailing_stddev FROM s
WHERE day >= DATE '2020-01-29'
  AND CASE WHEN trailing_stddev = 0 THEN abs(line_count - trailing_mean) > 0
           ELSE abs(line_count - trailing_mean) > 3 * trailing_stddev END
