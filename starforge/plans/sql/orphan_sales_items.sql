-- Sales item keys whose order number is missing from the header extract.
SELECT vbeln, posnr, count(*) AS item_rows, max(_loaded_at) AS last_loaded_at
FROM vbap WHERE vbeln NOT IN (SELECT vbeln FROM vbak WHERE vbeln IS NOT NULL)
GROUP BY 1, 2
