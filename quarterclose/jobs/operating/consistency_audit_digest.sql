-- uses: consistency_audit
SELECT workbook, field, row_number() OVER (PARTITION BY workbook, field ORDER BY entity_id)::INT AS list_position,
    entity_id, sample,
    count(*) OVER (PARTITION BY workbook, field) AS n_offenders,
    greatest(n_offenders - 20, 0) AS n_more
FROM consistency_audit
QUALIFY list_position <= 20
