"""Read raw files from folders with an arbitrary layout."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose import files
from quarterclose.operators.joins import skew_safe_join
from quarterclose.sinks.file_sets import COMPLETION_MARK, SET_PATH


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read the files in a folder whose names match the glob pattern.

    Returns ``file_id``, ``folder``, ``file_name``, ``modified_at`` in UTC, and ``content``, which is read only
    when used. The id is a hash of the path and modification time, so it is stable while the file is unchanged.
    For each export under the folder, only the latest complete file set is read.
    """
    files_df = _list_files(spark, folder, pattern)
    if not re.match(SET_PATH, files.split_uri(spark, folder)[2]):
        markers = _list_files(spark, folder, COMPLETION_MARK)
        latest_versions = markers.groupBy("export").agg(
            F.max("version").alias("current_version")
        )
        files_df = skew_safe_join(files_df, latest_versions, ["export"], "left").filter(
            "version = '' OR version = current_version"
        )
    local_time = F.col("modificationTime").cast("timestamp_ntz")
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.regexp_replace("path", r"/[^/]*\z", "").alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.convert_timezone(None, F.lit("UTC"), local_time).alias("modified_at"),
        "content",
    )


def _list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List files with their ``export`` and dated ``version``; both are empty for files outside an export."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    path_columns = {
        name: F.regexp_extract("path", SET_PATH, group)
        for group, name in enumerate(["export", "version"], 1)
    }
    return reader.load(files.escape_glob(folder)).withColumns(path_columns)
