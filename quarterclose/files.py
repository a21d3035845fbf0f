"""Hadoop FileSystem helpers for marker files and directory listings. Not used for table data."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text, "utf-8"))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode("utf-8")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def split_uri(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Resolve a path as Spark would and return its scheme, authority and absolute path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
