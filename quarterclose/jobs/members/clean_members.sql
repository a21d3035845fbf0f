SELECT * REPLACE (
    if(isfinite(mensalidade), mensalidade, NULL) AS mensalidade,
    if(isfinite(custo_anual), custo_anual, NULL) AS custo_anual
)
FROM plan_members
WHERE row_id IN (SELECT min(row_id) FROM plan_members GROUP BY cpf) AND cpf IS NOT NULL AND isfinite(idade)
