"""The chart of accounts, mapping accounts to measures and measures to blocks.

Accounts match exactly, never by prefix, because operators report totals alongside their sub-accounts.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from quarterclose.plans.formulas import Formulas, Weights, flatten, parse_formula

# Measures derived from accounts.
ACCOUNT_FORMULAS: Formulas = {
    "premiums": parse_formula("311 312 313 32"),
    "claims": parse_formula("411 414"),
    "underwriting_result": parse_formula("premiums", subtract="claims"),
    "other_operating": parse_formula("331 332 333 34", subtract="441 442"),
    "operating_adjustment": parse_formula("314 315", subtract="443 43 46 415 416"),
    "financial_result": parse_formula("35", subtract="45"),
    "equity_result": parse_formula("36", subtract="47"),
    "financial_equity_total": parse_formula("financial_result equity_result"),
    "taxes": parse_formula("6111 6112 6119"),
    "profit_sharing": parse_formula("612"),
    "tax_total": parse_formula("taxes profit_sharing"),
}

# Income statement subtotals, each combining the previous subtotal with one block's total.
RESULT_FORMULAS: Formulas = {
    "gross_result": parse_formula("underwriting_result other_operating"),
    "operating_result": parse_formula("gross_result operating_adjustment"),
    "pre_tax_result": parse_formula("operating_result financial_equity_total"),
    "net_result": parse_formula("pre_tax_result", subtract="tax_total"),
}

# Measures of the simple operating report, and the differences that reconcile it to the statement's operating result.
SIMPLE_FORMULAS: Formulas = {
    "earned_premiums": parse_formula("311 312 32"),
    "simple_operating_result": parse_formula("earned_premiums", subtract="41"),
    "premium_gap": parse_formula("premiums", subtract="earned_premiums"),
    "claims_gap": parse_formula("41", subtract="claims"),
}

# Accounts exported at ledger line level, enriched with the operator's name and modality.
ENRICHED_ACCOUNTS = ("311", "3117", "3119", "41")

STATEMENT_MEASURES = (
    "premiums",
    "claims",
    "underwriting_result",
    "acct_331",
    "acct_332",
    "acct_333",
    "acct_34",
    "acct_441",
    "acct_442",
    "gross_result",
    "operating_result",
    "financial_result",
    "equity_result",
    "pre_tax_result",
    "acct_6111",
    "acct_6112",
    "acct_6119",
    "acct_612",
    "net_result",
)
HEADLINE_MEASURES = ("premiums", "claims", "operating_result", "net_result")
SIMPLE_MEASURES = ("earned_premiums", "acct_41", "simple_operating_result")

_MEASURES = flatten({**ACCOUNT_FORMULAS, **RESULT_FORMULAS, **SIMPLE_FORMULAS})


def weights_of(measures: Iterable[str]) -> dict[str, Weights]:
    """Return the account weights of each measure. A name such as ``acct_41`` refers to that single account."""
    return {
        name: (
            {name.removeprefix("acct_"): 1}
            if name.startswith("acct_")
            else _MEASURES[name].weights
        )
        for name in measures
    }


def get_required_accounts(measures: Iterable[str]) -> list[str]:
    """Return the sorted accounts that the given measures depend on."""
    return sorted(
        {account for weights in weights_of(measures).values() for account in weights}
    )


@dataclass(frozen=True, eq=False)
class Block:
    """A section of the income statement that is extracted and stored independently."""

    name: str
    # The block's stored workbooks are named ``<file_prefix>_DD_MM_YYYY.xlsx``.
    file_prefix: str
    # Maps each measure to its column in ``block_rows``, in report order with the total last.
    stored_columns: Mapping[str, str]

    @property
    def measures(self) -> list[str]:
        return list(self.stored_columns)

    @property
    def total(self) -> str:
        return self.measures[-1]

    @property
    def accounts(self) -> list[str]:
        return get_required_accounts(self.measures)


UNDERWRITING = Block(
    "underwriting",
    "base_financeira_agrupada_dinamica",
    {
        "premiums": "contraprestacoes",
        "claims": "eventos_liquidos",
        "underwriting_result": "resultado",
    },
)
OTHER_OPERATING = Block(
    "other_operating",
    "base_auxresbru_dinamica",
    {
        "acct_331": "c331",
        "acct_332": "c332",
        "acct_333": "c333",
        "acct_34": "c34",
        "acct_441": "c441",
        "acct_442": "c442",
        "other_operating": "aux_res_bru",
    },
)
OPERATING_ADJUSTMENT = Block(
    "operating_adjustment", "base_calculo_dinamico_X", {"operating_adjustment": "x"}
)
FINANCIAL_EQUITY = Block(
    "financial_equity",
    "base_fin_patrimonial_dinamica",
    {
        "acct_35": "c35",
        "acct_45": "c45",
        "financial_result": "resultado_financeiro",
        "acct_36": "c36",
        "acct_47": "c47",
        "equity_result": "resultado_patrimonial",
        "financial_equity_total": "resultado_final",
    },
)
TAXES = Block(
    "taxes",
    "base_impostos_participacoes",
    {
        "acct_6111": "c6111",
        "acct_6112": "c6112",
        "acct_6119": "c6119",
        "taxes": "impostos",
        "acct_612": "c612",
        "profit_sharing": "participacoes",
        "tax_total": "resultado_final",
    },
)
BLOCKS = (UNDERWRITING, OTHER_OPERATING, OPERATING_ADJUSTMENT, FINANCIAL_EQUITY, TAXES)
BLOCK_NAMES = [block.name for block in BLOCKS]
BLOCK_MEASURES = [measure for block in BLOCKS for measure in block.measures]
STATEMENT_ACCOUNTS = get_required_accounts(STATEMENT_MEASURES)
