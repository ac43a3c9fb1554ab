-- Received sales item rows and their defects per UTC load day.
SELECT CAST(_loaded_at AS DATE) AS load_day, count(*) AS rows,
       count(*) FILTER (WHERE matnr IS NULL) AS null_material,
       count(*) FILTER (WHERE kwmeng IS NULL) AS null_quantity,
       count(*) FILTER (WHERE kwmeng = 0) AS zero_quantity,
       count(*) FILTER (WHERE kwmeng < 0) AS negative_quantity,
       count(*) FILTER (WHERE netwr IS NULL) AS null_value,
       count(*) FILTER (WHERE netwr < 0) AS negative_value
FROM vbap GROUP BY 1
