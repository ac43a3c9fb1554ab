-- One row per material document line: the one with the least load time (ties: least other columns).
SELECT mblnr, mjahr, zeile, bwart, matnr, werks, lgort, budat, shkzg, menge, dmbtr, waers, _loaded_at
FROM (SELECT *, row_number() OVER (
          PARTITION BY mblnr, mjahr, zeile
          ORDER BY _loaded_at ASC, bwart ASC NULLS FIRST, matnr ASC NULLS FIRST, werks ASC NULLS FIRST,
                   lgort ASC NULLS FIRST, budat ASC NULLS FIRST, shkzg ASC NULLS FIRST,
                   menge ASC NULLS FIRST, dmbtr ASC NULLS FIRST, waers ASC NULLS FIRST) AS rn
      FROM mseg) t
WHERE rn = 1
