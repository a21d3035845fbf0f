"""Size-limited samples of labelled documents, for fitting small models in a single process."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterclose.operators.frames import union_by_name, require_columns
from quarterclose.workspace import materialize

# A single text may use at most 1 / _MIN_TEXTS of the sample's byte budget.
_MIN_TEXTS = 50


def collect_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_per_label: Mapping[int, int],
    max_bytes: int,
) -> tuple[pa.Array, np.ndarray]:
    """Collect full texts and their labels: at most ``max_per_label[value]`` per label value and ``max_bytes`` in total.

    Selection and order are determined by a hash of ``doc_id``, regardless of partitioning. Null labels and empty
    texts are skipped. Rows are deduplicated by ``doc_id``, keeping the maximum label and text.
    """
    sample_order = [F.xxhash64("doc_id"), F.col("doc_id")]
    texts_df = require_columns(documents, ["doc_id", "text"]).select("doc_id", "text")
    labelled_df = (
        require_columns(labels, ["doc_id", label_column])
        .groupBy("doc_id")
        .agg(F.max(label_column).cast("int").alias("label"))
    )
    labelled_df = materialize(
        labelled_df.join(texts_df.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels_df = union_by_name(
        labelled_df.filter(F.col("label") == value).orderBy(*sample_order).limit(n)
        for value, n in max_per_label.items()
    )
    sampled_texts_df = (
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )

    # The unpartitioned window covers only sampled documents. It uses a different hash so the cutoff favours no label.
    n_bytes = F.octet_length("text")
    window = Window.orderBy(F.xxhash64("doc_id", "label"), "doc_id")
    cumulative_df = sampled_texts_df.filter(
        n_bytes.between(1, max_bytes // _MIN_TEXTS)
    ).withColumn("end", F.sum(n_bytes).over(window))
    sample = cumulative_df.filter(F.col("end") <= max_bytes).toArrow().sort_by("end")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
