-- Staged material types outside the six accepted codes.
SELECT material_type, count(*) AS occurrences FROM stg_materials
WHERE material_type IS NOT NULL AND material_type NOT IN ('FERT', 'HALB', 'ROH', 'HIBE', 'DIEN', 'NLAG')
GROUP BY 1
