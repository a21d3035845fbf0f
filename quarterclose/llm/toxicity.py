"""Compression-based toxicity scoring: text is toxic if a dictionary trained on toxic text improves its compression.

One Zstandard dictionary is trained on non-toxic ("ordinary") text and another on toxic text. Each document window
is compressed with and without the toxic dictionary, and the bytes saved are the signal. Three techniques keep a few
toxic words from being masked by random differences between the dictionaries:

- Words are encoded as 8-byte hashes, so only whole words match and savings do not depend on word length.
- Toxic documents consist mostly of non-toxic words, which are removed before training the toxic dictionary.
- The toxic dictionary is prepended to the ordinary one, so non-toxic words cost the same in both passes.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterclose.llm.rows import text_or_empty, with_arrow_columns
from quarterclose.llm.samples import collect_labelled_sample
from quarterclose.llm.words import Words, run_ids, run_sums, run_offsets
from quarterclose.operators.frames import require_columns

WINDOW_WORDS = 32
DICTIONARY_BYTES = 32 * 1024

# Training sample size limits.
MAX_TOXIC_DOCUMENTS = 1200
MAX_ORDINARY_DOCUMENTS = 2800
MAX_SAMPLE_BYTES = 12 * 1024 * 1024

# Minimum toxic-to-ordinary frequency ratio and log-likelihood ratio for a word to be discriminative.
_MIN_RATE_RATIO = 20
_MIN_LOG_LIKELIHOOD = 9

_STEM_LETTERS = 6
_N_FOLDS = 5
# Candidate per-window thresholds, in bytes. Binary fractions sum exactly, so scores do not depend on batching.
_ALLOWANCES = (0.125, 0.25, 0.5, 1.0, 2.0)
_SLOPES = np.geomspace(0.5, 16, 21)

# Zstandard needs training data many times the dictionary size, and does not search for matches in trailing bytes.
_TRAINING_WORDS = 100_000
_WINDOW_END = bytes(range(1, 17))
_COMPRESSION = {
    "window_log": 18,
    "hash_log": 17,
    "chain_log": 17,
    "search_log": 6,
    "min_match": 6,
}


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries with calibrated thresholds. Empty dictionaries classify all text as non-toxic.

    Each window contributes its bytes saved minus ``allowance``. A text's raw score is the maximum sum over
    consecutive windows, so a toxic passage is detected regardless of document length. The final score is a
    sigmoid that equals 0.5 when the raw score is ``threshold``, with steepness set by ``slope``.
    """

    ordinary: bytes = b""
    toxic: bytes = b""
    allowance: float = 0.5
    threshold: float = 7.0
    slope: float = 2.0

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> "ToxicityModel":
        """Train on texts labelled 1 (toxic) or 0, calibrating the thresholds by cross-validation."""
        words = _extract_normalized_words(texts)
        is_toxic = labels == 1
        model = cls(*_train_dictionaries(words, is_toxic))
        if not model.toxic:
            return model
        folds = np.arange(len(texts)) % _N_FOLDS
        raw_scores = np.zeros((len(_ALLOWANCES), len(texts)))
        for is_held_out in (folds == fold for fold in range(_N_FOLDS)):
            fold_model = cls(
                *_train_dictionaries(
                    _filter_texts(words, ~is_held_out), is_toxic[~is_held_out]
                )
            )
            savings, n_windows = fold_model.savings(_filter_texts(words, is_held_out))
            raw_scores[:, is_held_out] = [
                max_subarray_sums(savings - allowance, n_windows)
                for allowance in _ALLOWANCES
            ]
        candidates = [
            replace(model, allowance=allowance)._calibrated(values, is_toxic)
            for allowance, values in zip(_ALLOWANCES, raw_scores)
        ]
        return min(candidates, key=lambda candidate: candidate[0])[1]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score between 0 and 1 for each text. Higher means more likely to be toxic."""
        savings, n_windows = self.savings(_extract_normalized_words(texts))
        return 1 / (
            1
            + np.exp(
                -self.slope
                * self._margin(max_subarray_sums(savings - self.allowance, n_windows))
            )
        )

    def savings(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved by the toxic dictionary per window, and the window count per text."""
        windows, n_windows = _encode_windows(words)
        # Zstandard sizes its tables from the dictionary length, so the baseline replaces the toxic part with padding.
        baseline_lengths = _compressed_lengths(
            windows, b"\xff" * len(self.toxic) + self.ordinary
        )
        return (
            baseline_lengths - _compressed_lengths(windows, self.toxic + self.ordinary),
            n_windows,
        )

    def _margin(self, raw_scores: np.ndarray) -> np.ndarray:
        return np.log1p(raw_scores) - np.log1p(self.threshold)

    def _calibrated(
        self, raw_scores: np.ndarray, is_toxic: np.ndarray
    ) -> tuple[tuple, "ToxicityModel"]:
        """Tune the threshold on error count, then the slope on log loss. Return ``((errors, loss), model)``."""
        unique_scores = np.unique(raw_scores)
        thresholds = (
            (unique_scores[:-1] + unique_scores[1:]) / 2
            if len(unique_scores) > 1
            else np.array([self.threshold])
        )
        n_false_negatives = np.searchsorted(np.sort(raw_scores[is_toxic]), thresholds)
        n_errors = (
            n_false_negatives
            + np.sum(~is_toxic)
            - np.searchsorted(np.sort(raw_scores[~is_toxic]), thresholds)
        )
        best_thresholds = thresholds[n_errors == n_errors.min()]
        model = replace(
            self, threshold=float(best_thresholds[len(best_thresholds) // 2])
        )
        margins = np.where(is_toxic, 1, -1) * model._margin(raw_scores)
        losses = np.logaddexp(0, -np.outer(_SLOPES, margins)).sum(axis=1)
        return (n_errors.min(), losses.min()), replace(
            model, slope=float(_SLOPES[losses.argmin()])
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = MAX_TOXIC_DOCUMENTS,
    max_ordinary: int = MAX_ORDINARY_DOCUMENTS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on a size-limited sample of the documents whose ``toxic`` value in ``labels`` is 1 or 0.

    If either class is missing or no word is discriminative, the model classifies all text as non-toxic.
    """
    return ToxicityModel.fit(
        *collect_labelled_sample(
            documents, labels, "toxic", {1: max_toxic, 0: max_ordinary}, max_bytes
        )
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the row's full text. Null or empty text gets the minimum score, which is below 0.5.
    """
    require_columns(documents, ["text"])
    scored = with_arrow_columns(
        documents, lambda texts: [model.scores(texts)], "score double", text_or_empty()
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def max_subarray_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the maximum subarray sum of each run, or 0 for a run with no positive values."""
    run_indices = run_ids(counts)
    # Offset each run below all previous runs so that the cumulative minimum resets at run boundaries.
    prefix_sums = np.cumsum(values) - 2 * np.abs(values).sum() * run_indices
    max_sums = np.zeros(len(counts))
    np.maximum.at(
        max_sums, run_indices, prefix_sums - np.minimum.accumulate(prefix_sums - values)
    )
    return max_sums


def _extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words, inserting a stem before each long word so inflections match."""
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    stems = pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LETTERS)
    encoded = pa.concat_arrays([stems, words.vocabulary]).dictionary_encode()
    pairs = encoded.indices.to_numpy().reshape(2, -1).T[words.codes]
    is_long = pairs[:, 0] != pairs[:, 1]
    codes = pairs[np.column_stack([is_long, np.ones_like(is_long)])]
    return Words(
        encoded.dictionary, codes, words.counts + run_sums(is_long, words.counts)
    )


def _filter_texts(words: Words, mask: np.ndarray) -> Words:
    return Words(
        words.vocabulary, words.codes[np.repeat(mask, words.counts)], words.counts[mask]
    )


def _encode_windows(words: Words) -> tuple[list[bytes], np.ndarray]:
    """Return all windows as packed word hashes, and the window count per text. A text's last window may be partial."""
    n_windows = -(-words.counts // WINDOW_WORDS)
    text_ids = run_ids(n_windows)
    starts = run_offsets(words.counts)[text_ids] + WINDOW_WORDS * (
        np.arange(len(text_ids)) - run_offsets(n_windows)[text_ids]
    )
    ends = np.minimum(starts + WINDOW_WORDS, np.cumsum(words.counts)[text_ids])
    encoded = words.hashes().astype("<u8").tobytes()
    return [
        encoded[8 * start : 8 * end]
        for start, end in zip(starts.tolist(), ends.tolist())
    ], n_windows


def _compressed_lengths(windows: list[bytes], dictionary_content: bytes) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY, **_COMPRESSION
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    return np.array(
        [len(compress(window + _WINDOW_END)) for window in windows], np.int64
    )


def _train_dictionaries(words: Words, is_toxic: np.ndarray) -> tuple[bytes, bytes]:
    """Train the ordinary and toxic dictionaries. Both are empty if no word is discriminative."""
    ordinary = _filter_texts(words, ~is_toxic)
    toxic = _filter_texts(words, is_toxic)
    is_discriminative = _find_discriminative_words(toxic, ordinary)[toxic.codes]
    if not is_discriminative.any():
        return b"", b""
    discriminative = Words(
        words.vocabulary,
        toxic.codes[is_discriminative],
        run_sums(is_discriminative, toxic.counts),
    )
    return _train_dictionary(ordinary), _train_dictionary(discriminative)


def _train_dictionary(words: Words) -> bytes:
    """Train a dictionary. The trainer processes samples in chunks, so small inputs are repeated to fill them all."""
    windows = _encode_windows(words)[0]
    n_words = len(words.codes)
    samples = windows[:: -(-n_words // _TRAINING_WORDS)] * -(
        -_TRAINING_WORDS // n_words
    )
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=1024, d=8, split_point=1.0, steps=1
    ).as_bytes()


def _find_discriminative_words(toxic: Words, ordinary: Words) -> np.ndarray:
    """Return a vocabulary mask of the words that are significantly overrepresented in toxic text."""
    toxic_counts = _count_distinct_contexts(toxic)
    ordinary_counts = _count_distinct_contexts(ordinary)
    if not (toxic_counts.any() and ordinary_counts.any()):
        return np.zeros(len(toxic_counts), bool)
    toxic_share = toxic_counts.sum() / (toxic_counts.sum() + ordinary_counts.sum())
    total_counts = np.maximum(toxic_counts + ordinary_counts, 1)
    log_likelihood = sum(
        observed * np.log(np.maximum(observed, 1) / (total_counts * expected_share))
        for observed, expected_share in (
            (toxic_counts, toxic_share),
            (ordinary_counts, 1 - toxic_share),
        )
    )
    is_overrepresented = (
        toxic_counts / toxic_share
        >= _MIN_RATE_RATIO * ordinary_counts / (1 - toxic_share)
    )
    return is_overrepresented & (log_likelihood >= _MIN_LOG_LIKELIHOOD)


def _count_distinct_contexts(words: Words) -> np.ndarray:
    """Count each word's distinct preceding words, so duplicate documents and lines do not inflate the counts."""
    vocab_size = max(len(words.vocabulary), 1)
    bigrams = pc.unique(
        words.codes[:-1].astype(np.int64) * vocab_size + words.codes[1:]
    ).to_numpy()
    return np.bincount(bigrams % vocab_size, minlength=vocab_size)
