"""Portuguese column headers used in source files and published reports."""

from collections.abc import Iterable

# File name prefixes of the published statement and movement workbooks.
STATEMENT_FILE_PREFIX = "CONSOLIDADO_FINAL_ANS_"
MOVEMENT_FILE_PREFIX = "arquivo_base_cenario_saude_"

# Prefixes of the upper-cased headers in ledger files.
LEDGER_PREFIXES = ("REG_ANS", "CD_CONTA_CONTABIL", "VL_SALDO_INICIAL", "VL_SALDO_FINAL")

# Prefixes of the upper-cased headers in registry files, mapped to their canonical headers.
REGISTRY_PREFIXES = {
    "REGISTRO": "REGISTRO_OPERADORA",
    "NOME_FANTASIA": "Nome_Fantasia",
    "MODALIDADE": "Modalidade",
}

# Movement workbook headers. The columns of ``movement_rows`` are these headers in lower case.
MOVEMENT_HEADERS = {
    "entity_id": "REGISTRO_OPERADORA",
    "trade_name": "Nome_Fantasia",
    "modality": "Modalidade",
    "period": "Trimestre",
    "account": "CD_CONTA_CONTABIL",
    "movement": "Diferenca",
}

# Member workbook headers.
MEMBER_HEADERS = {
    "person_id": "CPF",
    "plan": "Plano",
    "age": "Idade",
    "monthly_fee": "Mensalidade",
    "dependants": "Dependentes",
    "visits": "Consultas",
    "annual_cost": "Custo_Anual",
}

# Block and income statement headers. Single-account columns use the account code as their header.
STATEMENT_HEADERS = {
    "entity_id": "REG_ANS",
    "period": "Trimestre",
    "premiums": "Contraprestações efetivas",
    "claims": "Eventos Líquidos",
    "underwriting_result": "Resultado",
    "other_operating": "AuxResBru",
    "gross_result": "Resultado Bruto",
    "operating_adjustment": "X",
    "operating_result": "Resultado Operacional",
    "financial_result": "Resultado Financeiro Líquido",
    "equity_result": "Resultado Patrimonial",
    "financial_equity_total": "Resultado Final",
    "pre_tax_result": "Resultado Antes impostos",
    "taxes": "impostos e contribuições",
    "profit_sharing": "Participações sobre o lucro",
    "tax_total": "Resultado Final",
    "net_result": "Resultado Líquido",
}

# Headers of the published operating report.
OPERATING_HEADERS = {
    "entity_id": "REGISTRO_OPERADORA",
    "trade_name": "Nome_Fantasia",
    "modality": "Modalidade",
    "earned_premiums": "Contraprestações Efetivas/Prêmios Ganhos de Assistência à Saúde",
    "acct_41": "41",
    "simple_operating_result": "RES_OPERACIONAL",
}


def get_statement_headers(columns: Iterable[str]) -> dict[str, str]:
    """Map the given block or statement columns to their headers."""
    return {
        name: STATEMENT_HEADERS.get(name) or name.removeprefix("acct_")
        for name in columns
    }
