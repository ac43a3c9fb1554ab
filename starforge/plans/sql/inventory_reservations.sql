-- Open reservations per stock position, joined to the stock on hand.
WITH latest AS (
    SELECT * FROM resb
    QUALIFY row_number() OVER (
        PARTITION BY rsnum, rspos
        ORDER BY _loaded_at DESC, matnr DESC NULLS LAST, werks DESC NULLS LAST, lgort DESC NULLS LAST,
                 bdter DESC NULLS LAST, bdmng DESC NULLS LAST, enmng DESC NULLS LAST, meins DESC NULLS LAST,
                 kzear DESC NULLS LAST, xloek DESC NULLS LAST) = 1
),
reserved AS (
    SELECT matnr, werks, lgort, count(*) AS items, sum(bdmng - coalesce(enmng, 0)) AS quantity, min(bdter) AS earliest
    FROM latest
    WHERE bdmng - coalesce(enmng, 0) > 0 AND kzear IS NOT TRUE AND xloek IS NOT TRUE
    GROUP BY matnr, werks, lgort
)
SELECT coalesce(i.material_id, r.matnr) AS material_id, coalesce(i.plant, r.werks) AS plant,
       coalesce(i.storage_location, r.lgort) AS storage_location, coalesce(r.items, 0) AS open_reservations,
       coalesce(r.quantity, 0) AS quantity_reserved, r.earliest AS earliest_requirement,
       coalesce(i.quantity_on_hand, 0) AS quantity_on_hand,
       coalesce(i.quantity_on_hand, 0) - coalesce(r.quantity, 0) AS quantity_available
FROM fct_inventory i
FULL JOIN reserved r ON i.material_id = r.matnr AND i.plant = r.werks
    AND coalesce(i.storage_location, chr(1)) = coalesce(r.lgort, chr(1))
