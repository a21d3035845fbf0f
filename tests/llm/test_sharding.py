import zlib
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from quarterclose.llm import queries
from quarterclose.llm.sharding import assign_shards, write_shards
from quarterclose.sources.tables import read_table
from tests.llm.corpus import make_df, make_edge_case_rows
from tests.support.compare import read_output_rows, collect_sorted_tuples

SOURCE_SIZES = {"hot": 700, "mid": 290, "rare": 13, "single": 1}
ROWS = [
    (n, "text", source) for n, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def test_shard_order_matches_global_sort_by_fractional_rank(spark, like_a_cluster):
    documents_df = make_df(spark, ROWS)
    source_counts = Counter()
    fractional_ranks = []
    for _, doc_id, source in collect_sorted_tuples(
        documents_df, F.xxhash64(F.lit(5), "doc_id"), "doc_id", "source"
    ):
        source_counts[source] += 1
        fractional_ranks.append(
            (
                Fraction(2 * source_counts[source] - 1, 2 * SOURCE_SIZES[source]),
                source,
                doc_id,
            )
        )
    assignments = collect_sorted_tuples(
        assign_shards(documents_df, 7, seed=5), "shard", "slot", "doc_id", "source"
    )
    assert [row[2] for row in assignments] == [
        doc_id for *_, doc_id in sorted(fractional_ranks)
    ]

    shard_sizes = Counter(row[0] for row in assignments)
    shard_source_counts = Counter((row[0], row[3]) for row in assignments)
    assert set(shard_sizes.values()) == {143, 144}
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    ]
    assert all(
        abs(shard_source_counts[shard, source] - n / 7) <= 2
        for source, n in SOURCE_SIZES.items()
        for shard in range(7)
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, like_a_cluster, out_dir):
    write_shards(make_df(spark, ROWS), out_dir, 3)
    shards = [read_output_rows(f"{out_dir}/shards/shard={shard}") for shard in range(3)]
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    assert (
        sorted(
            (row["doc_id"], row["text"], row["source"])
            for shard in shards
            for row in shard
        )
        == ROWS
    )


def test_manifest_lists_size_and_checksum_of_every_document(spark, sample_dir):
    texts = collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    manifest_df = queries.shard_manifest(spark, sample_dir)
    assert (
        collect_sorted_tuples(manifest_df, "doc_id", "size", "text_crc32") == expected
    )
    assert collect_sorted_tuples(manifest_df.select("shard").distinct(), "*") == [
        (shard,) for shard in range(16)
    ]


def test_handles_edge_case_rows_and_more_shards_than_rows(odd_documents):
    single_partition_df, multi_partition_df = (
        assign_shards(odd_documents.repartition(n), 40) for n in (1, 4)
    )
    assert collect_sorted_tuples(single_partition_df, "slot", "key", "rank") == [
        (0, "mine", "mine")
    ] * len(make_edge_case_rows())
    assert collect_sorted_tuples(
        single_partition_df, "shard", "doc_id", "text"
    ) == collect_sorted_tuples(multi_partition_df, "shard", "doc_id", "text")
    assert single_partition_df.select("shard").distinct().count() == len(
        make_edge_case_rows()
    )


def test_handles_empty_input(no_documents):
    assert assign_shards(no_documents, 4).isEmpty()
