-- The files that hold a block, ranked from the newest within each folder and block.
WITH prefixes(block, prefix) AS (
    VALUES ('underwriting', 'base_financeira_agrupada_dinamica_'), ('other_operating', 'base_auxresbru_dinamica_'),
        ('operating_adjustment', 'base_calculo_dinamico_X_'), ('financial_equity', 'base_fin_patrimonial_dinamica_'),
        ('taxes', 'base_impostos_participacoes_')
), dated AS (
    SELECT folder, block, file_id, file_name,
        try_strptime(regexp_extract(file_name, '\d\d_\d\d_\d{4}'), '%d_%m_%Y')::DATE AS version_date
    FROM folder_files JOIN prefixes ON starts_with(file_name, prefix) AND ends_with(file_name, '.xlsx')
)
SELECT *, count(*) OVER (PARTITION BY folder, block) AS n_versions,
    row_number() OVER (PARTITION BY folder, block ORDER BY version_date DESC NULLS LAST, file_name, file_id) AS recency
FROM dated
