"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last return documents. Models are
trained on the labelled documents in the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.llm import queries
from quarterclose.llm.mixing import mix_whole_documents
from quarterclose.llm.near_duplicates import drop_near_duplicates
from quarterclose.llm.packing import pack_chunks
from quarterclose.llm.quality import evaluate_quality
from quarterclose.llm.rows import nest_columns
from quarterclose.llm.toxicity import score_toxicity
from quarterclose.sources.tables import read_table
from quarterclose.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    evaluated = evaluate_quality(
        nest_columns(docs, text=F.col("text")), queries.build_line_model(spark, sf_dir)
    )
    return evaluated.filter("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are predicted to be toxic."""
    scored = score_toxicity(
        nest_columns(docs, text=F.col("text")),
        queries.build_toxicity_model(spark, sf_dir),
    )
    return scored.filter(F.col("predicted") == 0).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each source's target weight."""
    return mix_whole_documents(docs, queries.MIXTURE_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including upsampled copies, and return the chunks with their token IDs and positions."""
    return pack_chunks(queries.build_token_chunks(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
