"""Scaled MinHash sketches: a document's fingerprint is every shingle hash below a fixed fraction of the hash range.

Implements FracMinHash (Irber et al., 2022). All documents use the same threshold, so sketch size grows with text
length and sketches merge by union. Unlike fixed-size sketches, they can detect a short text inside a much longer one.

A sketch is a sorted ``array<bigint>``. If no hash falls below the threshold, the minimum hash is kept so that
short texts remain distinguishable from each other and from empty text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterclose.llm.rows import text_or_empty, with_arrow_columns
from quarterclose.llm.words import SHINGLE_WORDS, iter_shingle_sets

# Shingles are sampled at a rate of 1 / SCALE. Only sketches with the same scale are comparable.
SCALE = 8

_MAX_HASH = 2**63 - 1


def with_sketches(
    documents: DataFrame,
    scale: int = SCALE,
    shingle_words: int = SHINGLE_WORDS,
    **text_columns: Column | str,
) -> DataFrame:
    """Add a sketch column for each ``name=text_column`` argument, defaulting to ``sketch="text"``.

    Each sketch depends only on its own full text. Text that is null or has no words yields an empty sketch.
    """
    text_columns = text_columns or {"sketch": "text"}

    def build_sketch(shingles: np.ndarray) -> np.ndarray:
        hashes = (shingles >> np.uint64(1)).view(np.int64)
        return hashes[: max(1, hashes.searchsorted(_MAX_HASH // scale, "right"))]

    def compute_sketches(*columns: pa.Array) -> list[list]:
        return [
            list(map(build_sketch, iter_shingle_sets(column, shingle_words)))
            for column in columns
        ]

    schema = ", ".join(f"`{name}` array<bigint>" for name in text_columns)
    return with_arrow_columns(
        documents, compute_sketches, schema, *map(text_or_empty, text_columns.values())
    )


def merge_sketches(
    left: Column | str, right: Column | str, scale: int = SCALE
) -> Column:
    """Return the sketch of the union of two shingle sets, downsampled if ``scale`` exceeds that of the inputs."""
    union = F.sort_array(F.array_union(left, right))
    return F.filter(
        union, lambda value, index: (value <= _MAX_HASH // scale) | (index == 0)
    )


def estimate_containment(
    query: Column | str, reference: Column | str, scale: int = SCALE
) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``, unbiased regardless of their sizes.

    Returns null if ``query`` has no hash below the threshold, since there is no sample to estimate from.
    """
    return F.when(
        F.get(query, 0) <= _MAX_HASH // scale,
        F.size(F.array_intersect(reference, query)) / F.size(query),
    )


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity, from 0 to 1. Identical sketches score 1, even if both are empty."""
    n_common = F.size(F.array_intersect(left, right))
    n_union = F.size(F.array_union(left, right))
    return F.coalesce(F.try_divide(n_common, n_union), F.lit(1.0))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
