-- The state of all documents at each month start, rebuilt from the extracts loaded before it.
WITH moments AS (
    SELECT CAST(m AS DATE) AS known_at FROM range(DATE '2020-02-01', DATE '2026-08-02', INTERVAL 1 MONTH) t(m)
),
headers AS (
    SELECT known_at, vbeln, auart, erdat FROM moments JOIN vbak ON _loaded_at < known_at
    QUALIFY row_number() OVER (
        PARTITION BY known_at, vbeln
        ORDER BY _loaded_at DESC, auart DESC NULLS LAST, vkorg DESC NULLS LAST, vtweg DESC NULLS LAST, spart DESC NULLS LAST,
                 kunnr DESC NULLS LAST, erdat DESC, audat DESC NULLS LAST, gbstk DESC NULLS LAST) = 1
),
items AS (
    SELECT known_at, vbeln, netwr FROM moments JOIN vbap ON _loaded_at < known_at
    QUALIFY row_number() OVER (
        PARTITION BY known_at, vbeln, posnr
        ORDER BY _loaded_at DESC, matnr DESC NULLS LAST, arktx DESC NULLS LAST, kwmeng DESC NULLS LAST,
                 vrkme DESC NULLS LAST, netwr DESC NULLS LAST) = 1
),
sums AS (
    SELECT strftime(erdat, '%Y-%m') AS order_month, known_at, count(*) AS lines, sum(coalesce(netwr, 0)) AS net_value
    FROM headers JOIN items USING (known_at, vbeln)
    WHERE auart NOT IN ('ZRE', 'ZCR') AND known_at > last_day(erdat)
    GROUP BY 1, 2
),
grid AS (
    SELECT f.order_month, m.known_at
    FROM (SELECT order_month, min(known_at) AS since FROM sums GROUP BY 1) f JOIN moments m ON m.known_at >= f.since
)
SELECT order_month, known_at, coalesce(lines, 0) AS lines, coalesce(net_value, 0) AS net_value,
       coalesce(net_value, 0) - lag(coalesce(net_value, 0), 1, 0) OVER (PARTITION BY order_month ORDER BY known_at) AS change
FROM grid LEFT JOIN sums USING (order_month, known_at)
