-- uses: clean_members
SELECT 'plan' AS group_kind, plano AS group_label, count(*) AS n_members, coalesce(fsum(mensalidade), 0) AS total
FROM clean_members WHERE plano IS NOT NULL GROUP BY plano
UNION ALL
SELECT 'age_band', label, count(row_id), coalesce(fsum(mensalidade), 0)
FROM (VALUES ('<30', 0, 30), ('30-50', 30, 50), ('>50', 50, 100)) AS bands(label, above, up_to)
LEFT JOIN clean_members ON idade > above AND idade <= up_to
GROUP BY label
