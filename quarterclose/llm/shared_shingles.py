"""Count the shingles that each connected component of documents shares with any other component."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterclose.llm.words import to_list_array
from quarterclose.session import register_pickle_by_value
from quarterclose.workspace import materialize

_COUNTS_SCHEMA = "component bigint, n_shared bigint"
_PARTITION_SCHEMA = "slice bigint, components array<bigint>, shingles array<bigint>"


def compute_shared_shingle_bounds(
    shingles_df: DataFrame, n_partitions: int
) -> DataFrame:
    """Given rows of ``component`` and ``shingles``, return ``n_shared`` for each component that shares a shingle.

    The count is exact for a component contained in one batch, and an upper bound otherwise. Shingles are hash
    partitioned and shuffled as one row per batch and partition, and each partition is counted by one task. Two
    components prove that a shingle is shared, so each batch shuffles at most two per shingle and counts the rest
    map-side. This limits skew, even from a shingle that occurs in a third of all documents.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = batch["component"].take(
                pc.list_parent_indices(batch["shingles"])
            )
            pairs = _deduplicate_pairs(components, batch["shingles"].flatten())
            is_excess = pairs.groupby("shingle").cumcount() >= 2
            tables = [
                _count_by_component(pairs[is_excess]),
                _partition_shingles(pairs[~is_excess], n_partitions),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    def count_shared(partition: pa.Table) -> pa.Table:
        pairs = _deduplicate_pairs(
            pc.list_flatten(partition["components"]),
            pc.list_flatten(partition["shingles"]),
        )
        return _count_by_component(pairs[pairs.duplicated("shingle", keep=False)])

    register_pickle_by_value()
    map_output_df = materialize(
        shingles_df.select("component", "shingles").mapInArrow(
            pre_aggregate, f"{_COUNTS_SCHEMA}, {_PARTITION_SCHEMA}"
        )
    )
    partitions_df = map_output_df.dropna(subset="slice").select(
        "slice", "components", "shingles"
    )
    partition_counts_df = partitions_df.groupBy("slice").applyInArrow(
        count_shared, _COUNTS_SCHEMA
    )
    counts_df = partition_counts_df.unionByName(
        map_output_df.select(*partition_counts_df.columns).dropna()
    )
    return counts_df.groupBy("component").agg(F.sum("n_shared").alias("n_shared"))


def _deduplicate_pairs(components: pa.Array, shingles: pa.Array) -> pd.DataFrame:
    return pd.DataFrame(
        {"component": components.to_numpy(), "shingle": shingles.to_numpy()}
    ).drop_duplicates()


def _count_by_component(pairs: pd.DataFrame) -> pa.Table:
    return pa.table(
        np.unique(pairs["component"], return_counts=True), ["component", "n_shared"]
    )


def _partition_shingles(pairs: pd.DataFrame, n_partitions: int) -> pa.Table:
    sorted_pairs = pairs.assign(slice=pairs["shingle"] % n_partitions).sort_values(
        "slice"
    )
    partition_ids, sizes = np.unique(sorted_pairs["slice"], return_counts=True)
    list_arrays = [
        to_list_array(sorted_pairs[name].to_numpy(), sizes)
        for name in ("component", "shingle")
    ]
    return pa.table([partition_ids, *list_arrays], ["slice", "components", "shingles"])
