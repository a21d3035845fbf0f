-- uses: income_statement
SELECT period,
    dense_rank() OVER (ORDER BY period[3:6] DESC, period[1] DESC)::INT AS period_position,
    dense_rank() OVER (ORDER BY period DESC)::INT AS label_position,
    entity_id,
    row_number() OVER (PARTITION BY period ORDER BY entity_id) AS row_position,
    net_result
FROM income_statement
