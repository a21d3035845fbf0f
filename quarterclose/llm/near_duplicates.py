"""Near-duplicate clustering: circulant MinHash LSH generates candidates, and exact Jaccard similarity verifies them.

Documents that share a band form a *bucket*. A bucket may hold a third of the corpus, so its pairs are never
enumerated. Instead:

1. Identical shingle sets are deduplicated before banding.
2. Documents that share buckets are assigned to the same *block*, or to several if they do not fit in one. A task
   processes a *tile* of one or two blocks, compares the documents that share a band and are not yet connected,
   and returns only the edges needed to connect them.
3. A bucket that spans many blocks is *skewed*, and is pruned before its blocks are compared. Near duplicates merge
   through a hub document that is replicated to every block. Documents that only share a passage are dropped,
   because an exact bound shows that their overlap with all other documents is too small.

Pruning only skips comparisons whose outcome is known, so the result matches an all-pairs comparison within each
bucket. Work is quadratic only for large groups of documents whose similarity is just below the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterclose.llm.minhash import CirculantMinHash
from quarterclose.llm.rows import nest_columns, text_or_empty, with_arrow_columns
from quarterclose.llm.shared_shingles import compute_shared_shingle_bounds
from quarterclose.llm.words import (
    SHINGLE_WORDS,
    to_list_array,
    run_sums,
    iter_shingle_sets,
)
from quarterclose.operators.components import find_component_roots
from quarterclose.operators.frames import content_hash, empty_frame, require_columns
from quarterclose.operators.joins import fits_broadcast, skew_safe_join
from quarterclose.operators.ordering import first_per_group
from quarterclose.workspace import materialize

MIN_JACCARD_PERCENT = 75
SHINGLES_PER_BLOCK = 500_000

# Per-document overhead added to the shingle count when sizing blocks. This bounds the number of documents per task.
_DOCUMENT_WEIGHT = 250
# A bucket is skewed if its members outside the leader component span more blocks than this.
_MAX_SPAN = 4
# Shrink blocks by this factor to increase parallelism, unless a skewed bucket needs an all-pairs block comparison.
_SMALL_BLOCK_DIVISOR = 8
# Pruning continues while each pass retains at most this fraction of the members of skewed buckets.
_MIN_PROGRESS = 0.75

_MEMBER_COLUMNS = ["bucket", "doc_id", "n_shingles", "component"]


def cluster_near_duplicates(
    documents: DataFrame,
    min_percent: int = MIN_JACCARD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    minhash: CirculantMinHash | None = None,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates, returning each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.
    Each connected component is identified by its smallest id, and that document is kept.
    ``shingles_per_block`` bounds task memory and does not affect the result.

    Text that is null or has no words has no shingles and stays a singleton. So does a row with a null id, whose
    component is null. Duplicate rows get the same result. Different texts with the same id are treated as linked
    unless one is an exact duplicate of another document.
    """
    minhash = minhash or CirculantMinHash()
    texts = require_columns(documents, ["doc_id", "text"]).select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )

    def compute_signatures(batch: pa.Array) -> list[list]:
        shingle_sets = list(iter_shingle_sets(batch, shingle_words))
        return [
            list(map(func, shingle_sets))
            for func in (len, xxhash.xxh3_128_digest, minhash.bands)
        ]

    def compute_shingles_and_bands(batch: pa.Array) -> list[list]:
        shingle_sets = list(iter_shingle_sets(batch, shingle_words))
        return [
            [shingles.view(np.int64) for shingles in shingle_sets],
            list(map(minhash.bands, shingle_sets)),
        ]

    signatures = with_arrow_columns(
        texts,
        compute_signatures,
        "n_shingles bigint, digest binary, bands array<bigint>",
        "text",
    )
    labeled_docs = _group_exact_duplicates(materialize(signatures.drop("text")))
    canonical_docs = labeled_docs.filter(
        (F.col("n_shingles") > 0) & (F.col("component") == F.col("doc_id"))
    )
    members = _filter_unresolved_buckets(
        canonical_docs.withColumn("bucket", F.explode("bands"))
    )
    candidates = skew_safe_join(
        texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
    ).distinct()
    shingle_sets = with_arrow_columns(
        candidates,
        compute_shingles_and_bands,
        "shingles array<bigint>, bands array<bigint>",
        "text",
    ).drop("text")
    roots = empty_frame(documents.sparkSession, "component bigint, root bigint")
    for merges in _iter_component_merges(
        members, materialize(shingle_sets), min_percent, shingles_per_block
    ):
        roots = merges.union(
            _apply_merges(roots.toDF("former", "component"), merges).select(
                "former", "component"
            )
        )
    clusters = _apply_merges(
        labeled_docs.select("doc_id", "n_shingles", "component"), roots
    )
    is_canonical = F.col("component").eqNullSafe(F.col("doc_id"))
    return clusters.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options: object) -> DataFrame:
    """Keep one row per component from :func:`cluster_near_duplicates`, even if that row is duplicated."""
    clusters = cluster_near_duplicates(documents, **options).filter(
        F.col("doc_id").isNotNull()
    )
    duplicate_ids = materialize(
        clusters.groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    nested_docs = nest_columns(
        documents,
        doc_id=F.col("doc_id").cast("bigint"),
        content=content_hash(documents),
    )
    unique_docs = skew_safe_join(
        nested_docs, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_docs = skew_safe_join(
        nested_docs,
        duplicate_ids.filter("kept").select("doc_id"),
        ["doc_id"],
        "left_semi",
    )
    return unique_docs.unionByName(
        first_per_group(repeated_docs, ["doc_id"], ["content"])
    ).select("row.*")


def _group_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Add an initial ``component``: the smallest id among documents with the same shingle set."""
    is_comparable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    digest_stats = (
        signatures.filter(is_comparable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    joined = skew_safe_join(
        signatures, digest_stats.filter(F.col("n") > 1).drop("n"), ["digest"], "left"
    )
    return joined.withColumn(
        "component", F.coalesce(F.when(is_comparable, F.col("first")), "doc_id")
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding ``bucket_size`` and the smallest component id as ``leader``."""
    buckets = members.groupBy("bucket").agg(
        F.min("component").alias("leader"),
        F.count("*").alias("bucket_size"),
        (F.min("component") < F.max("component")).alias("is_open"),
    )
    return materialize(
        skew_safe_join(
            members.select(*_MEMBER_COLUMNS),
            buckets.filter("is_open").drop("is_open"),
            ["bucket"],
        )
    )


def _iter_component_merges(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, block_size: int
) -> Iterator[DataFrame]:
    """Yield each pass's merges, mapping ``component`` to its new ``root``, until all buckets are resolved."""
    prev_n_skewed = float("inf")
    small_block_size = max(1, block_size // _SMALL_BLOCK_DIVISOR)
    while not members.isEmpty():
        assignments, block_stats = _assign_blocks(members, small_block_size)
        span = F.count_if(F.col("highest") > F.col("leader")).alias("span")
        bucket_spans = block_stats.groupBy("bucket").agg(span, F.sum("n").alias("n"))
        skewed_buckets = materialize(bucket_spans.filter(F.col("span") > _MAX_SPAN))
        n_skewed = skewed_buckets.agg(F.sum("n")).first()[0] or 0
        is_stalled = n_skewed > _MIN_PROGRESS * prev_n_skewed
        if is_stalled:
            assignments, block_stats = _assign_blocks(members, block_size)
        if is_stalled or not n_skewed:
            yield _find_component_merges(
                _route_to_candidate_blocks(assignments, block_stats),
                shingle_sets,
                min_percent,
            )
            return
        skewed_members = materialize(
            skew_safe_join(
                assignments, skewed_buckets.select("bucket"), ["bucket"], "left_semi"
            )
        )
        unskewed_stats = skew_safe_join(
            block_stats, skewed_buckets.select("bucket"), ["bucket"], "left_anti"
        )
        merges = _find_component_merges(
            _route_to_candidate_blocks(assignments, unskewed_stats).union(
                _route_with_hubs(skewed_members)
            ),
            shingle_sets,
            min_percent,
        )
        yield merges
        members = _filter_unresolved_buckets(
            materialize(_apply_merges(skewed_members.select(*_MEMBER_COLUMNS), merges))
        )
        if not members.isEmpty():
            members = _filter_unresolved_buckets(
                _prune_candidates(members, shingle_sets, min_percent, small_block_size)
            )
        prev_n_skewed = n_skewed


def _assign_blocks(members: DataFrame, block_size: int) -> tuple[DataFrame, DataFrame]:
    """Return the members with their assigned ``block`` and ``hub``, plus statistics per bucket and block.

    Documents are grouped by the smallest leader among their buckets, which co-locates nearly all of a bucket. The
    hub is the group member with the most bucket collisions, so it is the most likely to match all the others. A
    leader component that overflows a block gets dedicated blocks, which need not be compared with each other.
    """
    doc_stats = materialize(
        members.groupBy("doc_id", "component").agg(
            F.min("leader").alias("leader"),
            F.sum("bucket_size").alias("centrality"),
            (F.max("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
        )
    )
    is_leader = F.col("component") == F.col("leader")
    leader_weight = F.sum(F.when(is_leader, F.col("weight")))
    dedicated_weight = F.when(leader_weight > block_size, leader_weight).otherwise(0)
    groups = doc_stats.groupBy("leader").agg(
        F.ceil(dedicated_weight / block_size).alias("n_own_blocks"),
        F.ceil((F.sum("weight") - dedicated_weight) / block_size).alias("n_blocks"),
        F.max(F.struct("centrality", "doc_id", "component")).alias("hub"),
    )
    is_dedicated = is_leader & (F.col("n_own_blocks") > 0)
    n_blocks = F.when(is_dedicated, F.col("n_own_blocks")).otherwise(F.col("n_blocks"))
    block = F.xxhash64("leader", is_dedicated, F.pmod(F.xxhash64("doc_id"), n_blocks))
    doc_blocks = skew_safe_join(doc_stats, groups, ["leader"]).select(
        "doc_id", block.alias("block"), "hub"
    )
    assignments = materialize(
        members.select(*_MEMBER_COLUMNS, "leader").join(doc_blocks, "doc_id")
    )
    block_stats = assignments.groupBy(
        "bucket", "leader", F.col("block").alias("other_block")
    ).agg(
        F.count("*").alias("n"),
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
    )
    return assignments, materialize(block_stats)


def _route_to_candidate_blocks(
    assignments: DataFrame, block_stats: DataFrame
) -> DataFrame:
    """Route each document to a tile for every block in which one of its buckets has another component."""
    has_other_component = (F.col("component") != F.col("lowest")) | (
        F.col("component") != F.col("highest")
    )
    tile = F.xxhash64(
        F.least("block", "other_block"), F.greatest("block", "other_block")
    )
    members = assignments.select("bucket", "doc_id", "component", "block")
    return (
        skew_safe_join(members, block_stats, ["bucket"])
        .filter(has_other_component)
        .select(tile.alias("tile"), "doc_id", "component")
    )


def _route_with_hubs(skewed_members: DataFrame) -> DataFrame:
    """Route each document and its hub to the tile for the document's own block."""
    tile = F.xxhash64("block", "block").alias("tile")
    return skewed_members.select(tile, "doc_id", "component").union(
        skewed_members.select(tile, "hub.doc_id", "hub.component")
    )


def _find_component_merges(
    tile_assignments: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Link similar documents within each tile and return the ``root`` of every merged component."""
    tiles = _join_shingle_sets(tile_assignments, shingle_sets).groupBy("tile")
    edges = tiles.applyInArrow(
        lambda tile: _link_tile(tile, min_percent), "node bigint, parent bigint"
    )
    return find_component_roots(edges).toDF("component", "root")


def _join_shingle_sets(df: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Join distinct rows to their shingle sets. The rows are broadcast if they fit, to avoid shuffling the sets."""
    df = materialize(df.distinct())
    if fits_broadcast(df):
        return skew_safe_join(shingle_sets, df, ["doc_id"], is_small=True)
    return skew_safe_join(df, shingle_sets, ["doc_id"], is_small=False)


def _link_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return edges from each component in a tile to the smallest id connected to it by exact Jaccard similarity."""
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    codes = shingles.flatten().dictionary_encode().indices.to_numpy()
    encoded_sets = to_list_array(codes, sizes)
    doc_freq = np.bincount(codes)
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    shingle_mask = np.zeros(len(doc_freq), bool)

    candidates = np.flatnonzero(
        100 * run_sums(doc_freq[codes] > 1, sizes) >= min_percent * sizes
    )
    for n_processed, current in enumerate(candidates, 1):
        others = candidates[n_processed:]
        others = others[labels[others] != labels[current]]
        others = others[(bands[others] == bands[current]).any(axis=1)]
        if len(others):
            current_codes = encoded_sets[current].values.to_numpy()
            shingle_mask[current_codes] = True
            n_common = run_sums(
                shingle_mask[encoded_sets.take(others).flatten().to_numpy()],
                sizes[others],
            )
            shingle_mask[current_codes] = False
            matches = others[
                100 * n_common
                >= min_percent * (sizes[current] + sizes[others] - n_common)
            ]
            labels_to_merge = np.append(labels[matches], labels[current])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table(
        {
            "node": initial_labels[labels < initial_labels],
            "parent": labels[labels < initial_labels],
        }
    )


def _apply_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with its root from ``merges``, if it has one."""
    joined = skew_safe_join(df, merges, ["component"], "left")
    return joined.withColumn("component", F.coalesce("root", "component")).drop("root")


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, block_size: int
) -> DataFrame:
    """Drop members that cannot match any other component in their bucket.

    A document's overlap with another component is bounded by its own component's overlap with all others
    combined. That bound must reach the threshold against a document as small as the bucket's smallest.
    """
    member_shingles = _join_shingle_sets(
        members.select("doc_id", "component", "n_shingles"), shingle_sets
    )
    [n_shingles] = member_shingles.agg(F.sum("n_shingles")).first()
    overlap_bounds = compute_shared_shingle_bounds(
        member_shingles.orderBy("component", "doc_id"), n_shingles // block_size + 1
    )
    min_sizes = members.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))

    max_overlap = F.least("n_shared", "n_shingles")
    min_union = F.col("n_shingles") + F.greatest("smallest", max_overlap) - max_overlap
    members_with_bounds = skew_safe_join(
        skew_safe_join(members, overlap_bounds, ["component"]), min_sizes, ["bucket"]
    )
    return materialize(
        members_with_bounds.filter(100 * max_overlap >= min_percent * min_union).select(
            *_MEMBER_COLUMNS
        )
    )
