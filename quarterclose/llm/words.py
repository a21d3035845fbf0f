"""Word tokenization and shingling. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


class Words(NamedTuple):
    """A tokenized batch of texts, flattened and dictionary-encoded as ``codes`` into the batch's ``vocabulary``.

    Per-word values are computed once per vocabulary entry and then looked up by code.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts``, which must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        counts = np.bincount(
            pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
            minlength=len(texts),
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]


def iter_shingle_sets(
    texts: pa.Array, size: int = SHINGLE_WORDS
) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``size``-word shingles, with A-Z lowercased.

    A text with fewer than ``size`` words produces a single shingle, and a text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    padded = np.zeros(len(words.codes) + size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + size * run_ids(words.counts)] = words.hashes()
    hashes = np.zeros(len(padded) - size, np.uint64)
    for offset in range(size):
        hashes = hashes * _GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
    for shift, factor in _MIX_STEPS:
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)

    n_shingles = np.maximum(words.counts - size + 1, words.counts > 0)
    for start, count in zip(
        run_offsets(words.counts + size).tolist(), n_shingles.tolist()
    ):
        sorted_hashes = np.sort(hashes[start : start + count])
        is_first = np.ones(count, bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        yield sorted_hashes[is_first]


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, given the lengths of consecutive runs."""
    return np.cumsum(counts) - counts


def run_ids(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(counts)), counts)


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each run."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts)
    return prefix_sums[ends] - prefix_sums[ends - counts]


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )
