-- Sales order numbers with header rows but no item rows.
SELECT vbeln, count(*) AS header_rows, min(erdat) AS first_order_date
FROM vbak WHERE vbeln NOT IN (SELECT vbeln FROM vbap WHERE vbeln IS NOT NULL)
GROUP BY 1
