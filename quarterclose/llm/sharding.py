"""Shards that each mirror the mixture of sources, by proportional stratified interleaving.

Rows are shuffled by a seed and ranked within their source. Row r of a source of n rows gets the fraction
(r - 1/2) / n, and sorting all rows by fraction spreads every source evenly along the order. Any stretch of that
order has the mixture of the whole, and so has each shard and each part of one. Only built-in functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterclose.functions.numbers import integer_divide
from quarterclose.llm.rows import nest_with_row_key, unnest_columns
from quarterclose.operators.frames import content_hash, require_columns
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.ordering import with_row_numbers
from quarterclose.sinks.output import Output


def assign_shards(documents: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard``, from 0, and its ``slot`` there, without gaps from 0.

    The shards' numbers of rows are at most one apart, and a source's are within two of its fair share. Both ranks
    come from distributed sorts of narrow rows, so a hot source never lies in one task.

    Null is a source like any other, and texts play no part. Equal fractions go by source, and repeated or null
    ids by a hash of their rows. Each repeated row has a slot of its own. With too few rows, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    stored = nest_with_row_key(
        require_columns(documents, ["doc_id", "source"]),
        stratum=F.struct(F.col("source").cast("string").alias("source")),
        draw=F.xxhash64(F.lit(seed), "doc_id"),
        content=content_hash(documents),
    )
    ranked = with_row_numbers(
        stored.drop("row"), ["stratum"], ["draw", "content", "key"], "rank"
    )
    fractions = skew_safe_join(
        ranked, stored.groupBy("stratum").count(), ["stratum"]
    ).select(
        "key", "stratum", ((F.col("rank") - 0.5) / F.col("count")).alias("fraction")
    )
    interleaved = with_row_numbers(fractions, [], ["fraction", "stratum"], "rank")

    place = F.col("rank") - 1
    n_rows = F.lit(max(stored.count(), 1))
    shard = integer_divide(place * n_shards, n_rows)
    first_place = integer_divide(shard * n_rows + n_shards - 1, F.lit(n_shards))
    placed = stored.join(interleaved.select("key", "rank"), "key")
    return unnest_columns(
        placed, {"shard": shard.cast("int"), "slot": place - first_place}
    )


def write_shards(
    documents: DataFrame, out_dir: str, n_shards: int, seed: int = 0
) -> DataFrame:
    """Write the rows to ``shards/shard=<n>`` below ``out_dir``. Read by name, a shard's files are in slot order."""
    in_order = assign_shards(documents, n_shards, seed).orderBy("shard", "slot")
    return Output(documents.sparkSession, out_dir).table(
        "shards", in_order, ["shard"], is_sorted=True
    )
