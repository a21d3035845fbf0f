"""Pack tokenized documents into training sequences with sum-of-squares bin packing.

The algorithm is from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). It keeps the remaining
capacities of the open sequences varied, so that later chunks can find an exact fit. When lengths do not complement
each other, as with many copies of one document, it opens extra sequences that stay half empty. Each group is
therefore also packed in descending length order, opening a new sequence only when no open one fits, and the
packing with fewer sequences is used.
"""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterclose.functions.numbers import integer_divide
from quarterclose.llm.rows import (
    nest_with_row_key,
    nest_columns,
    cache_per_worker,
    text_or_empty,
    unnest_columns,
    with_arrow_columns,
)
from quarterclose.llm.tokenizing import IdEncoder
from quarterclose.operators.frames import content_hash, require_columns
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.ordering import with_row_numbers
from quarterclose.session import register_pickle_by_value

SEQUENCE_LENGTH = 4096
CHUNKS_PER_GROUP = 20_000

# Token ids are stored as binary strings of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    eod_token_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens, one row per chunk.

    Replaces ``text`` with ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and ``ids``.
    Each text is encoded in full and followed by ``eod_token_id``, so a null or empty text yields only that token.
    A document longer than ``capacity`` is split into full chunks and a remainder. Duplicate rows are preserved.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession, IdEncoder, Path(tokenizer_path).read_bytes()
    )
    id_size = ID_TYPE.itemsize
    eod_bytes = np.array([eod_token_id], ID_TYPE).tobytes()

    def encode_batch(texts: pa.Array) -> list[list[bytes]]:
        ids = get_encoder().encode(texts)
        encoded = ids.flatten().to_numpy().astype(ID_TYPE).tobytes()
        offsets = ids.offsets.to_pylist()
        return [
            [
                encoded[id_size * start : id_size * end] + eod_bytes
                for start, end in zip(offsets, offsets[1:])
            ]
        ]

    nested_df = nest_columns(require_columns(documents, ["text"]), text=text_or_empty())
    last_chunk_index = integer_divide(
        F.length("ids") - 1, F.lit(id_size * capacity)
    ).cast("int")
    chunks_df = with_arrow_columns(
        nested_df, encode_batch, "ids binary", "text"
    ).withColumn("piece", F.explode(F.sequence(F.lit(0), last_chunk_index)))
    ids = F.substring(
        "ids", F.col("piece") * id_size * capacity + 1, F.lit(id_size * capacity)
    )
    start = F.col("piece").cast("bigint") * capacity
    length = integer_divide(F.length(ids), F.lit(id_size))
    return unnest_columns(
        chunks_df,
        {"piece": F.col("piece"), "start": start, "length": length, "ids": ids},
    ).drop("text")


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_group: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``. The chunks of a sequence are contiguous from offset 0.

    Chunks are sorted by ``length`` and distributed round-robin into groups of at most ``pieces_per_group``, so every
    group has the same length distribution. Each group is packed by one task, which sees only the lengths.
    Ties are broken by a row hash to keep reruns deterministic. A null length is treated as 0, and a length that
    is negative or above ``capacity`` raises ``ValueError``.
    """
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0))
    keyed_df = nest_with_row_key(
        require_columns(chunks_df, ["length"]),
        length=length,
        content=content_hash(chunks_df),
    )
    n_chunks, n_invalid = keyed_df.agg(
        F.count("*"), F.count_if(~F.col("length").between(0, capacity))
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have a length outside 0 to {capacity}.")
    n_groups = max(1, -(-n_chunks // pieces_per_group))
    ranked_df = with_row_numbers(
        keyed_df.drop("row"), [], [F.desc("length"), "content", "key"], "rank"
    )
    grouped_df = ranked_df.select(
        "key", "length", "rank", (F.col("rank") % n_groups).alias("group")
    )

    def pack_group(group: pa.Table) -> pa.Table:
        longest_first = group.sort_by("rank")
        shuffled = longest_first.take(np.random.RandomState(0).permutation(len(group)))
        packings = [
            (
                ordered,
                *pack_sum_of_squares(
                    ordered["length"].to_numpy(), capacity, open_bins_eagerly
                ),
            )
            for ordered, open_bins_eagerly in ((longest_first, False), (shuffled, True))
        ]
        group, bins, offsets = min(packings, key=lambda packing: packing[1].max())
        sequence_ids = bins * n_groups + group["group"].to_numpy()
        return pa.table(
            {"key": group["key"], "sequence_id": sequence_ids, "offset": offsets}
        )

    register_pickle_by_value()
    assignments_df = grouped_df.groupBy("group").applyInArrow(
        pack_group, "key bigint, sequence_id bigint, offset bigint"
    )
    return unnest_columns(
        skew_safe_join(keyed_df, assignments_df, ["key"]),
        {name: F.col(name) for name in ("sequence_id", "offset")},
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, concatenated ``ids`` and chunk start ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("pieces")
    )
    ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, open_bins_eagerly: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return the bin and offset of each.

    Let N(g) be the number of open bins with a gap (remaining capacity) of g. Each item is placed to minimize the
    sum of N(g) squared. Full bins are excluded, and ties go to the tightest fit. With ``open_bins_eagerly``, a new
    bin is scored like any other candidate; otherwise one is opened only when no open bin fits.
    """
    # Change in the sum when a bin with each gap is removed or added. A gap of ``capacity`` represents a new bin.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity], add_cost[0] = 0 if open_bins_eagerly else 4 * len(lengths), 0
    bins_by_gap = defaultdict(list)
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    n_bins = 0

    for item, length in enumerate(lengths.tolist()):
        gap = length + int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        bins[item] = bin_id = bins_by_gap[gap].pop() if bins_by_gap[gap] else n_bins
        offsets[item], n_bins = capacity - gap, max(n_bins, bin_id + 1)
        bins_by_gap[gap - length].append(bin_id)
        for changed_gap in (gap, gap - length):
            if 0 < changed_gap < capacity:
                n_open = len(bins_by_gap[changed_gap])
                remove_cost[changed_gap], add_cost[changed_gap] = (
                    1 - 2 * n_open if n_open else np.inf
                ), 1 + 2 * n_open
    return bins, offsets
