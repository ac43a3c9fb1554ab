-- Latest extracted version of each sales header (ties resolved by the other columns, largest first).
SELECT vbeln, auart, vkorg, vtweg, spart, kunnr, erdat, audat, gbstk, _loaded_at
FROM (SELECT *, row_number() OVER (
          PARTITION BY vbeln
          ORDER BY _loaded_at DESC, auart DESC NULLS LAST, vkorg DESC NULLS LAST, vtweg DESC NULLS LAST,
                   spart DESC NULLS LAST, kunnr DESC NULLS LAST, erdat DESC NULLS LAST,
                   audat DESC NULLS LAST, gbstk DESC NULLS LAST) AS rn
      FROM vbak) t
WHERE rn = 1
