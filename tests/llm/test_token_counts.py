from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarterclose.llm import queries
from quarterclose.llm.token_counts import ATTRIBUTION_RULES, count_tokens, concat_fields
from quarterclose.llm.tokenizing import SpanEncoder, get_tokenizer_path
from quarterclose.sources.tables import read_table
from tests.llm.corpus import make_df, make_edge_case_rows, prose
from tests.support.compare import collect_dicts, collect_sorted_tuples

LAYOUT_SCHEMA = "text string, layout array<struct<name: string, length: int>>"


@pytest.fixture(scope="module")
def rank_file():
    return get_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def offsets_of():
    """Return a function that computes reference token offsets using another library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def make_layout(*lengths):
    return [
        {"name": str(index), "length": length} for index, length in enumerate(lengths)
    ]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attributes_tokens_to_sections_by_character_offset(
    spark, rank_file, offsets_of, rule
):
    lengths = [3, 0, 1, 1, 9, 4, 2, 11]
    texts = [
        "Internationalization 😀 of naïve tokenization, étape 2",
        "short",
        *(prose(n, 12) for n in range(20)),
    ]
    df = make_df(
        spark, [(text, make_layout(*lengths)) for text in texts], LAYOUT_SCHEMA
    )
    for row in collect_dicts(count_tokens(df, rank_file, sections="layout", rule=rule)):
        char_section_ids = [
            index for index, length in enumerate([*lengths, 999]) for _ in range(length)
        ]
        token_section_ids = [
            char_section_ids[start:end] for start, end in offsets_of(row["text"])
        ]
        expected_counts = Counter(
            {"first": ids[0], "last": ids[-1], "most": max(ids, key=ids.count)}[rule]
            for ids in token_section_ids
        )
        assert [section["n_tokens"] for section in row["sections"]] + [
            row["n_outside"]
        ] == [expected_counts[n] for n in range(9)]
        assert (row["n_tokens"], row["n_crossing"]) == (
            len(token_section_ids),
            sum(ids[0] != ids[-1] for ids in token_section_ids),
        )


def test_concatenated_fields_are_tokenized_as_one_text(spark, rank_file):
    df = make_df(
        spark, [("Hello", None, "big world")], "title string, note string, body string"
    )
    [row] = collect_dicts(
        count_tokens(df, rank_file, *concat_fields(["title", "note", "body"], " "))
    )
    sections = [tuple(section.values()) for section in row["sections"]]
    assert (sections, row["n_crossing"]) == (
        [("title", 0, 6, 2), ("note", 6, 7, 0), ("body", 7, 16, 2)],
        1,
    )


def test_line_token_counts_sum_to_document_total(spark, sample_dir, offsets_of):
    counts_df = queries.line_token_counts(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    for row in collect_dicts(counts_df):
        assert [
            row["text"][line["start"] : line["end"]] for line in row["sections"]
        ] == row["text"].splitlines(True)
        assert (
            sum(line["n_tokens"] for line in row["sections"])
            == row["n_tokens"]
            == len(offsets_of(row["text"]))
        )


def test_encodes_very_long_whitespace_run(rank_file):
    starts, ends = SpanEncoder(rank_file.read_bytes()).spans(
        "a" + " " * 1_100_000 + "b"
    )
    assert (len(starts), starts[-1], ends[-1]) == (1_100_001, 1_100_000, 1_100_002)


def test_handles_edge_case_rows(odd_documents, rank_file, offsets_of):
    counts = collect_sorted_tuples(
        count_tokens(odd_documents, rank_file), "n_tokens", "n_outside", "length"
    )
    assert counts == sorted(
        (len(offsets_of(text)), 0, "mine") for _, text, _ in make_edge_case_rows()
    )


def test_handles_null_and_out_of_range_sections(spark, rank_file):
    df = make_df(
        spark,
        [
            ("a b", None),
            ("a b c", [None, *make_layout(None, -4, 1, 99)]),
            (None, make_layout(5)),
        ],
        LAYOUT_SCHEMA,
        1,
    )
    counts_df = count_tokens(df, rank_file, sections=F.col("layout"))
    assert collect_sorted_tuples(
        counts_df, "text", "sections.end", "sections.n_tokens", "n_outside"
    ) == [
        ("a b", [], [], 2),
        ("a b c", [0, 0, 0, 1, 5], [0, 0, 0, 1, 2], 0),
        (None, [0], [0], 0),
    ]


def test_handles_empty_input_and_rejects_unknown_rule(no_documents, rank_file):
    assert count_tokens(no_documents, rank_file).isEmpty()
    with pytest.raises(ValueError, match="rule"):
        count_tokens(no_documents, rank_file, rule="split")
