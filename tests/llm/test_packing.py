import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarterclose.llm import queries
from quarterclose.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    pack_sum_of_squares,
)
from quarterclose.llm.tokenizing import IdEncoder, get_tokenizer_path
from quarterclose.sources.tables import read_table
from tests.llm.corpus import make_df, make_edge_case_rows
from tests.support.compare import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return IdEncoder(path.read_bytes()), Tokenizer.from_file(str(path))


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.PACKING_TOKENIZER)))
    for doc_id, text, *_ in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], ID_TYPE
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, ids[start : start + capacity].tobytes()


def first_fit_decreasing(lengths, capacity):
    free_space = np.full(len(lengths), capacity)
    for length in sorted(lengths, reverse=True):
        free_space[np.argmax(free_space >= length)] -= length
    return np.sum(free_space < capacity)


def assert_tightly_packed(packed_df, capacity, n_groups=1):
    sequence_lengths = defaultdict(int)
    placements = collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= first_fit_decreasing([length for *_, length in placements], capacity)
        + n_groups
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("aB's1.é\u0301Σİ😀 \n\t\x1c\x85\u00a0", max_size=20)
        | st.text(max_size=9),
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@given(st.lists(st.integers(1, 10), max_size=40), st.booleans())
def test_each_placement_minimizes_sum_of_squares(lengths, open_bins_freely):
    def placement_cost(free_space, bin_index, length):
        gap_counts = Counter(
            gap - length * (i == bin_index) for i, gap in enumerate(free_space)
        )
        is_penalized = free_space[bin_index] == 10 and not open_bins_freely
        return (
            is_penalized,
            sum(n**2 for gap, n in gap_counts.items() if 0 < gap < 10),
            free_space[bin_index],
        )

    free_space = [10] * len(lengths)
    for length, chosen_bin, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths), 10, open_bins_freely)
    ):
        costs = [
            placement_cost(free_space, bin_index, length)
            for bin_index, gap in enumerate(free_space)
            if gap >= length
        ]
        assert (
            placement_cost(free_space, chosen_bin, length) == min(costs)
            and offset == 10 - free_space[chosen_bin]
        )
        free_space[chosen_bin] -= length


def test_packs_sample_tightly_without_losing_tokens(spark, sample_dir):
    packed_df = queries.packed_sequences(spark, sample_dir)
    chunks = expected_pieces(
        collect_sorted_tuples(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        ),
        4096,
    )
    expected = [
        (*chunk_key, len(ids) // 4, zlib.crc32(ids)) for *chunk_key, ids in chunks
    ]
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert_tightly_packed(packed_df, 4096)


def test_grouped_packing_is_independent_of_partitioning(spark, like_a_cluster):
    rows = [(n, 1 + n * n % 97) for n in range(2000)] + [(0, 30)] * 1000
    first_df, second_df = (
        pack_chunks(
            make_df(spark, rows, "doc_id int, length int", n), 100, pieces_per_group=800
        )
        for n in (2, 5)
    )
    assert_tightly_packed(first_df, 100, n_groups=4)
    assert collect_sorted_tuples(first_df, "*") == collect_sorted_tuples(second_df, "*")


def test_edge_case_rows_round_trip_through_sequences(odd_documents):
    packed_df = pack_chunks(
        chunk_documents(
            odd_documents, get_tokenizer_path(queries.PACKING_TOKENIZER), 1, 512
        ),
        512,
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    unpacked = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed_df.filter("key = 'mine'").collect()
    )
    assert unpacked == Counter(expected_pieces(make_edge_case_rows(), 512))
    assert_tightly_packed(packed_df, 512)


def test_accepts_null_lengths_and_rejects_oversized_chunks(spark):
    assert collect_sorted_tuples(
        pack_chunks(make_df(spark, [(None,), (3,)], "length int"), 4),
        "length",
        "offset",
    ) == [(3, 0), (None, 3)]
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(make_df(spark, [(5,), (4,)], "length int"), 4)


def test_empty_input_returns_no_rows(no_documents):
    assert pack_chunks(queries.build_token_chunks(no_documents)).isEmpty()
