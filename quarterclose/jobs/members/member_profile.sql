-- uses: clean_members
WITH names AS (
    SELECT unnest(['mensalidade', 'idade', 'dependentes', 'consultas', 'custo_anual', 'data_adesao']) AS column_name
), cells AS (
    UNPIVOT (
        SELECT mensalidade, idade, dependentes::DOUBLE AS dependentes, consultas::DOUBLE AS consultas, custo_anual,
            (data_adesao - DATE '1970-01-01')::DOUBLE AS data_adesao
        FROM clean_members
    ) ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, count(value) AS n_values,
    if(column_name = 'data_adesao', NULL, coalesce(fsum(value), 0)) AS total,
    avg(value) AS mean,
    if(column_name = 'data_adesao', NULL, stddev_samp(value)) AS stddev,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value,
    if(column_name = 'data_adesao', NULL, coalesce(max(value, 5), [])) AS top_values
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
