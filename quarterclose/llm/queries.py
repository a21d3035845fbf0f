"""Jobs that run each operator on the tables in a data directory, with the settings used to build the corpus.

The tables are ``documents`` (``doc_id``, ``text``, ``source``) and ``labels`` (``doc_id``, ``quality``, ``toxic``).
"""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.llm.crf import ChainCrf
from quarterclose.llm.licenses import scan_licenses
from quarterclose.llm.mixing import Recipe, compute_mixture
from quarterclose.llm.near_duplicates import cluster_near_duplicates
from quarterclose.llm.packing import chunk_documents, pack_chunks
from quarterclose.llm.quality import evaluate_quality, train_line_model
from quarterclose.llm.rows import text_or_empty
from quarterclose.llm.sharding import assign_shards
from quarterclose.llm.token_counts import count_tokens
from quarterclose.llm.tokenizing import get_tokenizer_path
from quarterclose.llm.toxicity import (
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from quarterclose.llm.words import word_count
from quarterclose.sources.tables import read_table

COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
N_SHARDS = 16

# Source weights cycle through 3, 1 and 2, and the mixture is 1.5 times the size of the corpus.
MIXTURE_CONFIG = Recipe(
    lambda sources: list(islice(cycle([3, 1, 2]), len(sources))),
    volume=1.5,
    n_shards=N_SHARDS,
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), build_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the mixture."""
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    return compute_mixture(sizes_df, MIXTURE_CONFIG, F.col("size")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the quality filter."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), build_line_model(spark, data_dir)
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "content_share"
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and per line."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.select("doc_id", "n_tokens", "n_crossing", "sections")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's sequence and offset."""
    return pack_chunks(
        build_token_chunks(read_table(spark, data_dir, "documents")).drop("ids")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's shard, slot, size in bytes (including the separator) and checksum.

    ``law`` is the shard balancing strategy. Shards are balanced by row count, so adding one redistributes all rows.
    ``grown_shard``, the shard a row would move to if one were added, is therefore always null.
    """
    text_bytes = text_or_empty().cast("binary")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(metadata_df, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% test split whose toxicity labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the tables in ``data_dir``, excluding the held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def build_line_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the line model on the tables in ``data_dir``."""
    return train_line_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def build_token_chunks(documents: DataFrame) -> DataFrame:
    """Split documents into chunks for packing, each with its token ids and their checksum."""
    chunks_df = chunk_documents(
        documents.select("doc_id", "text"),
        get_tokenizer_path(PACKING_TOKENIZER),
        EOD_TOKEN_ID,
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


JOBS = {
    job.__name__: job
    for job in (
        quality_verdicts,
        toxicity_scores,
        near_duplicates,
        document_licenses,
        line_token_counts,
        source_mix,
        packed_sequences,
        shard_manifest,
    )
}
