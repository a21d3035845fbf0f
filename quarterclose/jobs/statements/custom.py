"""Custom statements defined by formulas in a configuration table."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.functions.numbers import MONEY_TYPE
from quarterclose.jobs.ledger.lines import read_ledger
from quarterclose.operators.ledger import FILING_KEY, attributed_lines
from quarterclose.operators.measures import weighted_sum
from quarterclose.plans.formulas import Formulas, Measure, flatten
from quarterclose.sinks.output import Output
from quarterclose.sources.tables import read_table

# Formulas are handwritten and inlined into the query plan. Exceeding this limit indicates the wrong input table.
MAX_TERMS = 100_000


def evaluate_statement_formulas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and store every measure defined in ``statement_formulas`` for each operator and quarter.

    Measures may reference each other to any depth. Those left undefined by a circular dependency are reported.
    """
    formulas = read_formulas(read_table(spark, data_dir, "statement_formulas"))
    measures = flatten(formulas)
    output = Output(spark, out_dir)
    output.summary(
        "statement_formulas",
        defined=len(measures),
        undefined=sorted(formulas.keys() - measures.keys()),
    )
    lines = attributed_lines(read_ledger(spark, data_dir))
    return output.table("statement_measures", evaluate_measures(lines, measures))


def read_formulas(terms: DataFrame) -> Formulas:
    """Collect formulas from a table of ``measure_name``, ``operand`` and ``factor``, summing duplicate terms."""
    summed_terms = (
        terms.groupBy("measure_name", "operand")
        .agg(F.sum("factor"))
        .take(MAX_TERMS + 1)
    )
    if len(summed_terms) > MAX_TERMS:
        raise ValueError(f"The statement formulas have more than {MAX_TERMS} terms.")
    formulas = defaultdict(dict)
    for measure, operand, factor in sorted(summed_terms):
        formulas[measure][operand] = factor
    return dict(formulas)


def evaluate_measures(lines: DataFrame, measures: dict[str, Measure]) -> DataFrame:
    """Return one row per filing and measure, including zeros, using a single aggregation over the lines."""
    amounts = [
        F.struct(
            F.lit(name).alias("measure_name"),
            F.lit(measure.depth).alias("depth"),
            weighted_sum(measure.weights).alias("amount"),
        )
        for name, measure in measures.items()
    ]
    amounts_type = f"array<struct<measure_name:string, depth:int, amount:{MONEY_TYPE}>>"
    filings = lines.groupBy(*FILING_KEY).agg(
        F.array(*amounts).cast(amounts_type).alias("amounts")
    )
    return filings.select(*FILING_KEY, F.inline("amounts"))
