"""Record linkage for registry entries that are likely to be related."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.functions.numbers import or_zero
from quarterclose.functions.text import DIGITS, keep_only_chars, trimmed_or_null
from quarterclose.jobs.registry.current import (
    current_operators,
    valid_entries,
    with_entity_id,
)
from quarterclose.operators.components import find_component_roots, link_by_shared_key
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.similarity import find_similar_pairs
from quarterclose.sources.tables import read_table
from quarterclose.workspace import materialize

COMPANY_NUMBER_DIGITS = 14

# Shorter names are often two edits apart by chance.
MIN_COMPARED_NAME_LENGTH = 8

# Approximate batch size for pairing operators that share a name, so a common name is spread across many tasks.
_OPERATORS_PER_BATCH = 100


def linked_operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group operators into connected components, linked by a shared company number or trade name."""
    entries = with_entity_id(read_table(spark, data_dir, "operator_registry")).dropna(
        subset=["entity_id"]
    )
    digits = keep_only_chars(F.col("cnpj"), DIGITS)
    company_key = F.when(
        F.length(digits) == COMPANY_NUMBER_DIGITS, F.concat(F.lit("company "), digits)
    )
    name_key = F.concat(
        F.lit("name "), F.lower(trimmed_or_null(F.col("nome_fantasia")))
    )
    node_keys = entries.select(
        F.col("entity_id").alias("node"),
        F.explode(F.array(company_key, name_key)).alias("key"),
    )
    roots = find_component_roots(link_by_shared_key(node_keys.dropna())).toDF(
        "entity_id", "group_id"
    )
    non_root_counts = roots.groupBy("group_id").agg(F.count("*").alias("n_followers"))
    operators = entries.select("entity_id").distinct().join(roots, "entity_id", "left")
    operators = operators.withColumn("group_id", F.coalesce("group_id", "entity_id"))
    grouped = skew_safe_join(operators, non_root_counts, ["group_id"], "left")
    return grouped.select(
        "entity_id", "group_id", (or_zero(F.col("n_followers")) + 1).alias("group_size")
    )


def similar_trade_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every pair of operators whose trade names have an edit distance of one or two."""
    operators = current_operators(
        valid_entries(read_table(spark, data_dir, "operator_registry"))
    )
    names = operators.select("entity_id", F.lower("trade_name").alias("text"))
    names = materialize(names.filter(F.length("text") >= MIN_COMPARED_NAME_LENGTH))
    batch_id = F.pmod(
        F.xxhash64("entity_id"), F.ceil(F.col("count") / _OPERATORS_PER_BATCH)
    ).alias("batch")
    names_with_counts = skew_safe_join(names, names.groupBy("text").count(), ["text"])
    batches = materialize(
        names_with_counts.groupBy("text", batch_id).agg(
            F.collect_list("entity_id").alias("ids")
        )
    )
    pairs = find_similar_pairs(names)
    for side in "ab":
        pairs = pairs.join(
            batches.toDF(f"text_{side}", f"batch_{side}", f"ids_{side}"), f"text_{side}"
        )
        # The explicit partition count stops AQE from coalescing partitions just before the rows fan out.
        partition_keys = [
            name for name in pairs.columns if name.startswith(("text_", "batch_"))
        ]
        pairs = pairs.repartition(
            spark.sparkContext.defaultParallelism, *partition_keys
        )
    pairs = pairs.withColumn("id_a", F.explode("ids_a")).withColumn(
        "id_b", F.explode("ids_b")
    )
    is_ordered = F.col("id_a") < F.col("id_b")
    return pairs.select(
        F.least("id_a", "id_b").alias("entity_a"),
        F.greatest("id_a", "id_b").alias("entity_b"),
        F.when(is_ordered, F.col("text_a")).otherwise(F.col("text_b")).alias("name_a"),
        F.when(is_ordered, F.col("text_b")).otherwise(F.col("text_a")).alias("name_b"),
        "distance",
    )
