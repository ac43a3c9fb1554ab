-- Sales, return and credit lines and values per order month, with the return rate.
WITH l AS (
    SELECT strftime(h.erdat, '%Y-%m') AS year_month, h.auart, i.netwr
    FROM vbak h JOIN vbap i ON h.vbeln = i.vbeln
),
m AS (
    SELECT year_month,
           count(*) FILTER (WHERE auart NOT IN ('ZRE', 'ZCR')) AS sales_lines,
           sum(netwr) FILTER (WHERE auart NOT IN ('ZRE', 'ZCR')) AS sales_value,
           count(*) FILTER (WHERE auart = 'ZRE') AS return_lines,
           sum(netwr) FILTER (WHERE auart = 'ZRE') AS return_value,
           count(*) FILTER (WHERE auart = 'ZCR') AS credit_lines,
           sum(netwr) FILTER (WHERE auart = 'ZCR') AS credit_value
    FROM l GROUP BY year_month
)
SELECT year_month, sales_lines, CAST(sales_value AS DECIMAL(25,2)) AS sales_value, return_lines,
       CAST(return_value AS DECIMAL(25,2)) AS return_value, credit_lines,
       CAST(credit_value AS DECIMAL(25,2)) AS credit_value,
       CASE WHEN sales_value IS NOT NULL AND sales_value <> 0 AND return_value IS NOT NULL THEN
            CAST(CAST(sign(CAST(return_value * 100 AS HUGEINT)) * sign(CAST(sales_value * 100 AS HUGEINT))
                 * ((20000 * abs(CAST(return_value * 100 AS HUGEINT)) + abs(CAST(sales_value * 100 AS HUGEINT)))
                    // (2 * abs(CAST(sales_value * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
       END AS return_rate_pct
FROM m
