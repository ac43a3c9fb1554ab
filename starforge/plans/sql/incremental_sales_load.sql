-- Final state of the incremental sales load: the latest header and item version of each key
-- (ties on load time resolved by the other columns, largest first), paired and staged.
WITH h AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY vbeln
        ORDER BY _loaded_at DESC, auart DESC NULLS LAST, vkorg DESC NULLS LAST, vtweg DESC NULLS LAST,
                 spart DESC NULLS LAST, kunnr DESC NULLS LAST, erdat DESC NULLS LAST,
                 audat DESC NULLS LAST, gbstk DESC NULLS LAST) AS rn FROM vbak) t WHERE rn = 1
),
i AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY vbeln, posnr
        ORDER BY _loaded_at DESC, matnr DESC NULLS LAST, arktx DESC NULLS LAST, kwmeng DESC NULLS LAST,
                 vrkme DESC NULLS LAST, netwr DESC NULLS LAST, waerk DESC NULLS LAST,
                 werks DESC NULLS LAST, lgort DESC NULLS LAST) AS rn FROM vbap) t WHERE rn = 1
)
SELECT left(h.vbeln, 10) AS sales_order_id, left(i.posnr, 6) AS line_item,
       left(h.auart, 4) AS order_type, left(h.vkorg, 4) AS sales_org,
       left(h.vtweg, 2) AS distribution_channel, left(h.spart, 2) AS division,
       left(h.kunnr, 10) AS customer_id, left(i.matnr, 18) AS material_id,
       h.erdat AS order_date, h.audat AS document_date,
       CAST(i.kwmeng AS DECIMAL(15,3)) AS order_quantity, left(i.vrkme, 3) AS sales_unit,
       CAST(i.netwr AS DECIMAL(15,2)) AS net_value, left(i.waerk, 5) AS currency,
       left(i.werks, 4) AS plant, left(i.lgort, 4) AS storage_location,
       CASE h.gbstk WHEN 'C' THEN 'completed' WHEN 'B' THEN 'partially_processed'
                    WHEN 'A' THEN 'not_processed' ELSE 'unknown' END AS processing_status,
       greatest(h._loaded_at, i._loaded_at) AS _loaded_at
FROM h JOIN i ON h.vbeln = i.vbeln
WHERE h.auart NOT IN ('ZRE', 'ZCR')
