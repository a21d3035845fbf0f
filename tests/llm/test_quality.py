from itertools import product

import numpy as np
import pytest

from quarterclose.llm import queries
from quarterclose.llm.crf import ChainCrf
from quarterclose.llm.quality import (
    UNTRAINED_LINE_MODEL,
    strip_boilerplate,
    evaluate_quality,
    train_line_model,
)
from quarterclose.sources.tables import read_table
from tests.llm.corpus import make_df, menu, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"
SEQUENCE_LENGTHS = np.array([3, 0, 1, 5, 2, 0])


def make_random_crf(seed):
    rng = np.random.default_rng(seed)
    return ChainCrf(rng.normal(size=(4, 3)), rng.normal(size=(3, 3))), rng.normal(
        size=(SEQUENCE_LENGTHS.sum(), 4)
    )


def score_all_paths(model, features):
    scores = features @ model.emissions
    return {
        path: scores[range(len(path)), path].sum()
        + model.transitions[path[:-1], path[1:]].sum()
        for path in product(range(3), repeat=len(features))
    }


def split_sequences(values):
    return [
        sequence
        for sequence in np.split(values, np.cumsum(SEQUENCE_LENGTHS))
        if len(sequence)
    ]


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_path(seed):
    model, features = make_random_crf(seed)
    path_scores = [
        score_all_paths(model, sequence) for sequence in split_sequences(features)
    ]
    assert model.decode(features, SEQUENCE_LENGTHS).tolist() == [
        label for scores in path_scores for label in max(scores, key=scores.get)
    ]


def test_log_likelihood_gradient_matches_finite_differences():
    model, features = make_random_crf(0)
    labels = np.random.default_rng(1).integers(3, size=len(features))

    def log_likelihood(weights):
        path_scores = [
            score_all_paths(ChainCrf(weights[:4], weights[4:]), sequence)
            for sequence in split_sequences(features)
        ]
        return sum(
            scores[tuple(true_path)] - np.logaddexp.reduce([*scores.values()])
            for scores, true_path in zip(path_scores, split_sequences(labels))
        )

    weights = np.vstack(model)
    deltas = 1e-6 * np.eye(21).reshape(21, 7, 3)
    numerical_gradient = [
        (log_likelihood(weights + delta) - log_likelihood(weights - delta)) / 2e-6
        for delta in deltas
    ]
    assert np.vstack(
        model.gradient(features, SEQUENCE_LENGTHS, labels)
    ).ravel() == pytest.approx(numerical_gradient, abs=1e-5)


def test_base_metrics_match_hand_computed_values(spark):
    rows = [
        (1, "a b c x\n#é😀|\n\n \n\na b c x\na b c x \nb c", "s"),
        (2, "a b", "s"),
        (3, "c a b c", "s"),
    ]
    assert collect_sorted_tuples(
        evaluate_quality(make_df(spark, rows, n_partitions=1)), *BASE_COLUMNS
    ) == [
        (1, 15, 18, 2, 1, 12, True),
        (2, 2, 2, 0, 0, 0, True),
        (3, 4, 4, 0, 0, 0, True),
    ]


def test_quality_thresholds_are_inclusive(spark):
    def make_text(n_repeated, n_words):
        return (
            " ".join(
                ["again"] * n_repeated + [f"w{n}" for n in range(n_words - n_repeated)]
            )
            + "."
        )

    rows = [
        (1, make_text(0, 49), "s"),
        (2, make_text(0, 50), "s"),
        (3, make_text(30, 60), "s"),
        (4, make_text(31, 60), "s"),
    ]
    assert collect_sorted_tuples(
        evaluate_quality(make_df(spark, rows)).filter("kept"), "doc_id"
    ) == [(2,), (3,)]


def test_base_metrics_match_reference_sql_on_sample(spark, sample_dir):
    metrics_df = queries.quality_verdicts(spark, sample_dir).select(*BASE_COLUMNS)
    assert_same_rows(metrics_df, run_sql(sample_dir, "base_quality_measures"))


def test_held_out_accuracy_on_sample(spark, sample_dir):
    documents_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    quality_df = evaluate_quality(
        documents_df, train_line_model(documents_df, labels_df.filter("doc_id % 2 = 0"))
    )
    outcomes = collect_sorted_tuples(
        quality_df.filter("doc_id % 2 = 1 AND NOT base_failed").join(
            labels_df, "doc_id"
        ),
        "quality",
        "kept",
    )
    assert set(outcomes) == {(0, False), (1, True)}


@pytest.mark.parametrize("is_trained", [False, True])
def test_filters_documents_by_content_share(spark, is_trained):
    rows = [(n, (prose if n % 4 else menu)(n, 200), "s") for n in range(80)]
    labels_df = make_df(
        spark, [(n, min(n % 4, 1)) for n in range(80 * is_trained)], LABELS_SCHEMA
    )
    model = train_line_model(make_df(spark, rows), labels_df)
    assert (model is UNTRAINED_LINE_MODEL) != is_trained

    body = prose(100, 100).replace("\n", " ")
    links = [menu(n, n).replace("\n", " | ") for n in (10, 12, 200)]
    pages = [
        (1, f"{links[0]}\n\n{body}\n{links[1]}", "s"),
        (2, f"{body}\n{links[2]}", "s"),
    ]
    quality_df = evaluate_quality(make_df(spark, pages), model)
    assert collect_sorted_tuples(
        quality_df,
        "doc_id",
        "boilerplate_lines",
        "base_failed",
        "kept",
        strip_boilerplate().alias("text"),
    ) == [
        (1, [0, 3], False, True, f"\n{body}"),
        (2, [1], False, False, body),
    ]


def test_handles_edge_case_rows(spark, odd_documents, tmp_path):
    model = train_line_model(
        odd_documents,
        make_df(spark, [(1, 0), (6, 0), (7, 1), (7, None), (None, 1)], LABELS_SCHEMA),
    )
    quality_df = evaluate_quality(odd_documents, model)
    kept_rows = collect_sorted_tuples(quality_df.filter("kept"), "doc_id", "row")
    assert kept_rows == [(n, "mine") for n in (-(2**62), 7, 7, 8, 9, 2**62, None)]
    distinct_rows = {row for row in make_edge_case_rows() if row[0] is not None}
    make_df(spark, list(distinct_rows)).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        quality_df.select(*BASE_COLUMNS).dropna().distinct(),
        run_sql(tmp_path, "base_quality_measures"),
    )


def test_handles_empty_input_and_null_text(spark, no_documents):
    assert evaluate_quality(no_documents).isEmpty()
    assert collect_sorted_tuples(
        evaluate_quality(make_df(spark, [(1, None, None)])), "content_share", "kept"
    ) == [(0.0, False)]
