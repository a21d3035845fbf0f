"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Each source's documents are concatenated in seeded random order and split into blocks. Integer block quotas are
allocated to sources, then to shards. A source fills its quotas with consecutive blocks from a seeded offset,
wrapping around for each additional epoch. Because the document order is random, this is a random sample, and
only the few documents at quota boundaries are split.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterclose.functions.numbers import clamp, integer_divide
from quarterclose.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from quarterclose.llm.rows import nest_with_row_key, nest_columns, unnest_columns
from quarterclose.llm.words import word_count
from quarterclose.operators.frames import content_hash, require_columns
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.ordering import with_running_total

# Quotas are computed on the driver from one row per source. Inputs with more sources than this are rejected.
MAX_SOURCES = 200_000

# The configured block size is reduced until the average source has this many blocks, to limit rounding error.
_MIN_BLOCKS_PER_SOURCE = 1000

_PLAN_SCHEMA = "source string, number bigint, source_size bigint, target double, block_size bigint, bounds array<bigint>"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    ``weights`` maps sources to weights; unlisted sources are excluded. It may also be a callable that takes all
    sources, sorted by code point with null last, and returns their weights. The mixture is ``volume`` times the
    size of the corpus, subject to no token being sampled more than ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]
    volume: float = 1.0
    max_epochs: int = 2
    n_shards: int = 16
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self):
        if self.volume < 0 or min(self.max_epochs, self.n_shards, self.block_size) < 1:
            raise ValueError(
                "A mix needs a volume of 0 or more, and at least one epoch, shard and token per block."
            )

    def weights_of(self, sources: list[str | None]) -> np.ndarray:
        """Resolve and validate the weight of each source."""
        raw_weights = (
            self.weights(sources)
            if callable(self.weights)
            else [self.weights.get(name, 0) for name in sources]
        )
        weights = np.array(raw_weights, float)
        if weights.shape != (len(sources),) or not np.all(
            np.isfinite(weights) & (weights >= 0)
        ):
            raise ValueError("Every source needs a finite weight of 0 or more.")
        return weights


def compute_mixture(
    documents: DataFrame, config: Recipe, size: Column | None = None
) -> DataFrame:
    """Add sampling columns to each row. ``size`` is its token count, defaulting to the word count of ``text``.

    - ``size``, ``source_size``, and the source's ``target``: its weighted share, with any excess over a source's
      epoch cap redistributed among the other sources.
    - ``spans``: the token ranges sampled from the row, each with its ``shard``, ``start`` and ``length``.
    - ``taken``: the total length of those spans. A source's total is within a few blocks of its target.

    Null is treated as a regular source. A null or negative size counts as 0 and is never sampled. Duplicate rows
    are separate documents. The result depends on the rows and the seed, not on row order or partitioning.
    """
    keyed_docs = nest_with_row_key(
        require_columns(documents, ["doc_id", "source"]),
        source=F.col("source").cast("string"),
        size=F.greatest(
            (word_count("text") if size is None else size).cast("bigint"), F.lit(0)
        ),
        draw=F.xxhash64(F.lit(config.seed), "doc_id"),
        content=content_hash(documents),
    )
    plan = plan_mixture(keyed_docs, config)
    sources = F.broadcast(plan.drop("bounds").withColumnRenamed("source", "planned"))
    docs_with_plan = keyed_docs.join(
        sources, F.col("source").eqNullSafe(F.col("planned"))
    )
    sampled_spans = _compute_document_spans(
        docs_with_plan.filter(F.col("size") > 0),
        _select_block_ranges(plan, config),
        config,
    )
    spans = F.sort_array(F.collect_list(F.struct("shard", "start", "length")))
    spans_by_doc = sampled_spans.groupBy("key").agg(
        spans.alias("spans"), F.sum("length").alias("taken")
    )
    outputs = {name: F.col(name) for name in ("size", "source_size", "target")}
    outputs |= {
        "taken": F.coalesce("taken", F.lit(0)),
        "spans": F.coalesce("spans", F.array()),
    }
    return unnest_columns(
        skew_safe_join(docs_with_plan, spans_by_doc, ["key"], "left"), outputs
    )


def mix_whole_documents(
    documents: DataFrame, config: Recipe, size: Column | None = None
) -> DataFrame:
    """Return the mixture as whole, unmodified rows, emitting a row each time its first token is sampled."""
    require_columns(documents, ["doc_id", "source"])
    size = word_count("text") if size is None else size
    mixture = compute_mixture(
        nest_columns(
            documents, doc_id=F.col("doc_id"), source=F.col("source"), size=size
        ),
        config,
        F.col("size"),
    )
    return mixture.select(
        "row", F.explode(F.filter("spans", lambda span: span["start"] == 0))
    ).select("row.*")


def plan_mixture(documents: DataFrame, config: Recipe) -> DataFrame:
    """Build one plan row per ``source`` from its total ``size``. Shard j gets ``bounds[j + 1] - bounds[j]`` blocks."""
    totals = (
        documents.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix can have at most {MAX_SOURCES} sources.")
    totals = totals.sort_by("source")
    sizes = totals["size"].to_numpy()
    weights = config.weights_of(totals["source"].to_pylist())
    token_budget = config.volume * sizes.sum()
    targets = allocate_capped_shares(token_budget, weights, config.max_epochs * sizes)

    block_size = int(
        np.clip(
            token_budget // (_MIN_BLOCKS_PER_SOURCE * max(len(sizes), 1)),
            1,
            config.block_size,
        )
    )
    n_blocks = -(-sizes // block_size)
    quotas = allocate_sainte_lague(
        round(token_budget / block_size), weights, config.max_epochs * n_blocks
    )
    # Use the quotas as weights so that every shard gets the final mixture proportions, including capped sources.
    cumulative_blocks = [
        int(quotas.sum()) * shard // config.n_shards
        for shard in range(config.n_shards + 1)
    ]
    bounds = np.column_stack(
        [allocate_sainte_lague(n, quotas, quotas) for n in cumulative_blocks]
    )
    columns = {
        "source": totals["source"],
        "number": np.arange(len(sizes)),
        "source_size": sizes,
        "target": targets,
        "block_size": np.full(len(sizes), block_size),
        "bounds": pa.array(list(bounds), pa.list_(pa.int64())),
    }
    return documents.sparkSession.createDataFrame(pa.table(columns), _PLAN_SCHEMA)


def _select_block_ranges(plan: DataFrame, config: Recipe) -> DataFrame:
    """Return the block ranges that fill each quota, as token offsets ``[run_begin, run_end)`` within the source."""
    block_size = F.col("block_size")
    source_size = F.col("source_size")
    n_blocks = integer_divide(source_size + block_size - 1, block_size)
    first_block = F.pmod(
        F.xxhash64(F.lit(config.seed), "source"), F.greatest(n_blocks, F.lit(1))
    )

    def get_token_offset(bound_index: Column) -> Column:
        block = first_block + F.get("bounds", bound_index) - F.col("lap") * n_blocks
        return clamp(block * block_size, 0, source_size)

    return (
        plan.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(config.n_shards - 1)))
        )
        .withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs))))
        .withColumns(
            {
                "run_begin": get_token_offset(F.col("shard")),
                "run_end": get_token_offset(F.col("shard") + 1),
            }
        )
        .filter(F.col("run_begin") < F.col("run_end"))
        .select("number", "source_size", "shard", "run_begin", "run_end")
    )


def _compute_document_spans(
    docs_with_plan: DataFrame, block_ranges: DataFrame, config: Recipe
) -> DataFrame:
    """Compute document offsets within each source and return one row per overlap of a document and a block range."""
    doc_sizes = docs_with_plan.select(
        "key", "number", "source_size", "draw", "content", "size"
    )
    doc_offsets = with_running_total(
        doc_sizes, ["number"], ["draw", "content", "key"], "size"
    )
    doc_start = F.col("running_total") - F.col("size")
    doc_end = F.col("running_total")

    # Bin the range join, with bins about as long as a block range, to avoid comparing each document with every shard.
    def get_bin(offset: Column) -> Column:
        return integer_divide(
            offset, integer_divide(F.col("source_size"), F.lit(config.n_shards)) + 1
        )

    def explode_bins(df: DataFrame, start: Column, end: Column) -> DataFrame:
        return df.withColumn(
            "cell", F.explode(F.sequence(get_bin(start), get_bin(end - 1)))
        )

    block_ranges = explode_bins(
        block_ranges, F.col("run_begin"), F.col("run_end")
    ).drop("source_size")
    overlap_start = F.greatest(doc_start, "run_begin")
    overlap_end = F.least(doc_end, "run_end")
    return (
        skew_safe_join(
            explode_bins(doc_offsets, doc_start, doc_end),
            block_ranges,
            ["number", "cell"],
        )
        .filter(
            (overlap_start < overlap_end) & (get_bin(overlap_start) == F.col("cell"))
        )
        .select(
            "key",
            "shard",
            (overlap_start - doc_start).alias("start"),
            (overlap_end - overlap_start).alias("length"),
        )
    )
