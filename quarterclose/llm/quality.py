"""Quality filtering: a conditional random field labels each line as content or boilerplate.

A document is kept if it passes two base rules and enough of its characters are in content lines. Lines are
classified by their own features and by repetition within their document, so copies in other documents have no effect.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterclose.llm.crf import ChainCrf
from quarterclose.llm.rows import text_or_empty, with_arrow_columns
from quarterclose.llm.samples import collect_labelled_sample
from quarterclose.llm.words import Words, to_list_array, run_ids, run_sums, run_offsets
from quarterclose.operators.frames import require_columns

CONTENT, BOILERPLATE = 0, 1

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

# Size limits for the training sample.
MAX_GOOD_DOCUMENTS = 1600
MAX_BAD_DOCUMENTS = 400
MAX_SAMPLE_BYTES = 6 * 1024 * 1024

# Line features and their weights before training. Positive weights indicate boilerplate.
PRIOR_WEIGHTS = {
    "constant": 0.0,
    "log_words": -0.75,
    "ends_sentence": -1.5,
    "is_duplicate": 2.0,
    "marked_words": 8.0,
    "letterless_words": 4.0,
    "capital_words": 6.0,
    "repeated_words": 3.0,
}
_PRIOR_SWITCH_COST = 1.0

UNTRAINED_LINE_MODEL = ChainCrf(
    np.array([[0.0, weight] for weight in PRIOR_WEIGHTS.values()]),
    _PRIOR_SWITCH_COST * (np.eye(2) - 1),
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_MARKUP_PATTERN = r"[#*$%&|<>{}\[\]=_~^\\©»•·]|[!?]{2}|://"
_SENTENCE_END_PATTERN = r"""[.!?…。]["'”’»)]*$"""

# Synthetic training pages are built from this many runs of up to this many consecutive lines.
_RUNS_PER_PAGE = 10
_LINES_PER_RUN = 2

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    content_share double, boilerplate_lines array<int>"""


class _LineMetrics(NamedTuple):
    """Metrics for the non-blank lines in a batch of texts. ``counts`` is per text; all other fields are per line."""

    counts: np.ndarray
    numbers: np.ndarray
    n_words: np.ndarray
    n_chars: np.ndarray
    n_symbols: np.ndarray
    is_duplicate: np.ndarray
    n_repeat_words: np.ndarray
    features: np.ndarray


def train_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_good: int = MAX_GOOD_DOCUMENTS,
    max_bad: int = MAX_BAD_DOCUMENTS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> ChainCrf:
    """Fit the line model on a size-limited sample of the documents that have a ``quality`` in ``labels``."""
    return fit_line_model(
        *collect_labelled_sample(
            documents, labels, "quality", {1: max_good, 0: max_bad}, max_bytes
        )
    )


def fit_line_model(texts: pa.Array, quality: np.ndarray) -> ChainCrf:
    """Fit on texts of quality 1 (good) or 0 (bad). Return ``UNTRAINED_LINE_MODEL`` if either class has no lines.

    Line labels are weakly supervised: lines of bad documents and duplicate lines are boilerplate, and the rest are
    content. Short runs of lines are shuffled into synthetic pages, so that the model sees label transitions.
    """
    metrics = _compute_line_metrics(texts)
    is_good = np.repeat(quality == 1, metrics.counts)
    if is_good.all() or not is_good.any():
        return UNTRAINED_LINE_MODEL
    line_labels = np.where(is_good & ~metrics.is_duplicate, CONTENT, BOILERPLATE)
    positions = np.arange(len(line_labels)) - np.repeat(
        run_offsets(metrics.counts), metrics.counts
    )
    runs = np.cumsum(positions % _LINES_PER_RUN == 0) - 1
    shuffled_runs = np.random.RandomState(0).permutation(runs[-1] + 1)[runs]
    # Hard-wrapped prose has no full stop at line ends. Zero this feature in half the runs to avoid overfitting to it.
    metrics.features[
        shuffled_runs % 2 == 0, list(PRIOR_WEIGHTS).index("ends_sentence")
    ] = 0
    order = np.argsort(shuffled_runs, kind="stable")
    return UNTRAINED_LINE_MODEL.fit(
        metrics.features[order],
        np.bincount(shuffled_runs // _RUNS_PER_PAGE),
        line_labels[order],
    )


def evaluate_quality(
    documents: DataFrame,
    model: ChainCrf = UNTRAINED_LINE_MODEL,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add quality metrics to each row, and a ``kept`` flag for whether it passes the filter.

    - ``n_words``: word count; ``word_chars``: code points in words; ``n_symbols``: count of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any trigram that occurs more than once in the text.
    - ``boilerplate_lines``: zero-based line numbers; ``content_share``: fraction of ``word_chars`` in content lines.
    - ``base_failed``: the text has too few words or too many repeated words.

    Each row is evaluated independently on its full text, and a value exactly at a threshold passes. A null or empty
    text scores zero on every metric and therefore fails.
    """

    def compute_metrics(texts: pa.Array) -> list:
        metrics = _compute_line_metrics(texts)
        is_content = model.decode(metrics.features, metrics.counts) == CONTENT
        per_line = (
            metrics.n_words,
            metrics.n_chars,
            metrics.n_symbols,
            metrics.is_duplicate,
            metrics.n_repeat_words,
        )
        content_chars, total_chars = (
            run_sums(metrics.n_chars * mask, metrics.counts)
            for mask in (is_content, True)
        )
        return [
            *[run_sums(values, metrics.counts) for values in per_line],
            content_chars / np.maximum(total_chars, 1),
            to_list_array(
                metrics.numbers[~is_content].astype(np.int32),
                run_sums(~is_content, metrics.counts),
            ),
        ]

    metrics_df = with_arrow_columns(
        require_columns(documents, ["text"]),
        compute_metrics,
        _METRICS_SCHEMA,
        text_or_empty(),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    has_enough_content = F.col("content_share") >= min_content_share
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & has_enough_content}
    )


def strip_boilerplate() -> Column:
    """Return ``text`` with its boilerplate lines removed. Applies to the output of :func:`evaluate_quality`."""
    lines = F.split("text", "\n")
    return F.array_join(
        F.filter(lines, lambda _, index: ~F.array_contains("boilerplate_lines", index)),
        "\n",
    )


def _compute_line_metrics(texts: pa.Array) -> _LineMetrics:
    lines = pc.split_pattern(texts, "\n")
    n_lines = lines.value_lengths().to_numpy()
    words = Words.of(lines.flatten())
    nonblank_indices = np.flatnonzero(words.counts)
    text_indices = run_ids(n_lines)[nonblank_indices]
    n_words = words.counts[nonblank_indices]

    def map_to_words(vocab_values: pa.Array) -> np.ndarray:
        return vocab_values.to_numpy(zero_copy_only=False)[words.codes]

    def compute_word_fraction(vocab_mask: pa.Array) -> np.ndarray:
        return run_sums(map_to_words(vocab_mask), n_words) / n_words

    line_codes = _factorize_pairs(
        text_indices,
        lines.flatten().take(nonblank_indices).dictionary_encode().indices.to_numpy(),
    )
    # Codes are assigned in order of first appearance, so only a line's first occurrence raises the running maximum.
    is_duplicate = np.diff(np.maximum.accumulate(line_codes), prepend=-1) == 0
    n_repeat_words = run_sums(
        _in_repeated_trigram(words.codes, np.repeat(text_indices, n_words)), n_words
    )
    last_words = words.vocabulary.take(words.codes[np.cumsum(n_words) - 1])
    features = {
        "constant": np.ones(len(nonblank_indices)),
        "log_words": np.log(np.minimum(n_words, 100)),
        "ends_sentence": pc.match_substring_regex(
            last_words, _SENTENCE_END_PATTERN
        ).to_numpy(zero_copy_only=False),
        "is_duplicate": is_duplicate,
        "marked_words": compute_word_fraction(
            pc.match_substring_regex(words.vocabulary, _MARKUP_PATTERN)
        ),
        "letterless_words": 1
        - compute_word_fraction(pc.match_substring_regex(words.vocabulary, r"\pL")),
        "capital_words": compute_word_fraction(pc.utf8_is_upper(words.vocabulary)),
        "repeated_words": n_repeat_words / n_words,
    }
    return _LineMetrics(
        counts=np.bincount(text_indices, minlength=len(texts)),
        numbers=nonblank_indices - run_offsets(n_lines)[text_indices],
        n_words=n_words,
        n_chars=run_sums(map_to_words(pc.utf8_length(words.vocabulary)), n_words),
        n_symbols=run_sums(
            map_to_words(pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)),
            n_words,
        ),
        is_duplicate=is_duplicate,
        n_repeat_words=n_repeat_words,
        features=np.column_stack([features[name] for name in PRIOR_WEIGHTS]),
    )


def _in_repeated_trigram(
    word_codes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    # The same word gets a different code in each text, so a trigram spanning two texts never repeats.
    per_text_codes = _factorize_pairs(text_indices, word_codes)
    trigram_codes = _factorize_pairs(
        _factorize_pairs(per_text_codes[:-2], per_text_codes[1:-1]), per_text_codes[2:]
    )
    starts = np.flatnonzero(np.bincount(trigram_codes)[trigram_codes] > 1)
    is_covered = np.zeros(len(word_codes), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return is_covered


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct pair of 32-bit codes, in order of first appearance."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
