"""Decode a DataFrame of binary files on the executors. Each file succeeds or fails atomically."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterclose.session import register_pickle_by_value

# Kinds of decoded row: a data record, the header of a file or archive member, and a file's decoding outcome.
RECORD = "record"
HEADER = "header"
OUTCOME = "outcome"

# Chunks from small files are combined into Arrow batches of about this many rows.
CHUNK_ROWS = 10_000

# Rows of a single kind in columnar form. Omitted columns are null.
Chunk = tuple[str, Mapping[str, Sequence | pa.Array]]
Decoder = Callable[[bytes], Iterator[Chunk]]


def decode_files(files_df: DataFrame, decoder: Decoder, columns_ddl: str) -> DataFrame:
    """Run ``decoder`` on the ``content`` of every row.

    The result has the other input columns, ``kind``, and the decoder's columns as declared in ``columns_ddl``.
    Each file ends with one outcome row holding ``n_records`` and ``error``; a failed file yields only that row.
    """
    passthrough_fields = [field for field in files_df.schema if field.name != "content"]
    decoded_schema = StructType.fromDDL(
        f"kind string, {columns_ddl}, n_records bigint, error string"
    )
    passthrough_cols = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(decoded_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                (file_index, chunk)
                for file_index, content in enumerate(batch.column("content"))
                for chunk in _decode_atomically(decoder, content.as_py(), arrow_schema)
            )
            yield from _to_batches(chunks, batch.select(passthrough_cols), arrow_schema)

    register_pickle_by_value()
    return files_df.mapInArrow(
        decode_batches, StructType(passthrough_fields + decoded_schema.fields)
    )


def filter_by_kind(decoded_df: DataFrame, *kinds: str) -> DataFrame:
    """Return the decoded rows of the given kinds."""
    return decoded_df.where(F.col("kind").isin(*kinds))


def repartition_for_decoding(files_df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle: decoding costs far more than compressed size suggests."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(parallelism)
        if files_df.rdd.getNumPartitions() * 2 <= parallelism
        else files_df
    )


def _decode_atomically(
    decoder: Decoder, content: bytes | None, schema: pa.Schema
) -> Iterator[Chunk]:
    """Decode a file in a single pass, buffering its rows until the whole file has decoded successfully.

    All but the first chunks are buffered in compressed form, which takes about as much memory as the file itself.
    """
    uncompressed_chunks = []
    compressed_chunks = []
    n_records = 0
    try:
        if content is None:
            raise ValueError("there is no content")
        for kind, columns in decoder(content):
            if n_records < CHUNK_ROWS:
                uncompressed_chunks.append((kind, columns))
            else:
                compressed_chunks.append((kind, _compress(columns, schema)))
            n_records += _num_rows(columns) if kind == RECORD else 0
    except MemoryError:
        # This is a task failure rather than a corrupt file, so let Spark retry.
        raise
    except Exception as error:
        yield OUTCOME, {"n_records": [0], "error": [f"{type(error).__name__}: {error}"]}
        return
    yield from uncompressed_chunks
    for kind, compressed in compressed_chunks:
        batch = pa.ipc.open_stream(compressed).read_next_batch()
        yield kind, dict(zip(batch.schema.names, batch.columns))
    yield OUTCOME, {"n_records": [n_records]}


def _compress(
    columns: Mapping[str, Sequence | pa.Array], schema: pa.Schema
) -> pa.Buffer:
    batch = pa.record_batch(
        {
            name: pa.array(values, schema.field(name).type)
            for name, values in columns.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


def _to_batches(
    chunks: Iterable[tuple[int, Chunk]],
    file_metadata: pa.RecordBatch,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Combine chunks into batches, adding each source file's columns from ``file_metadata`` by index."""
    pending: list[tuple[int, int, Mapping]] = []

    def flush() -> pa.RecordBatch:
        file_indexes, sizes, _ = zip(*pending)
        batch = file_metadata.take(np.repeat(file_indexes, sizes))
        for field in schema:
            parts = [
                columns.get(field.name) or [None] * size for _, size, columns in pending
            ]
            batch = batch.append_column(field, _concatenate(parts, field.type))
        pending.clear()
        return batch

    n_pending = 0
    for file_index, (kind, columns) in chunks:
        size = _num_rows(columns)
        pending.append((file_index, size, {"kind": [kind] * size, **columns}))
        if (n_pending := n_pending + size) >= CHUNK_ROWS:
            n_pending = 0
            yield flush()
    if pending:
        yield flush()


def _concatenate(
    parts: Iterable[Sequence | pa.Array], data_type: pa.DataType
) -> pa.Array:
    arrays = []
    for is_arrow, group in groupby(parts, lambda part: isinstance(part, pa.Array)):
        arrays += (
            group
            if is_arrow
            else [pa.array(list(chain.from_iterable(group)), data_type)]
        )
    return pa.concat_arrays(arrays)


def _num_rows(columns: Mapping[str, Sequence]) -> int:
    return len(next(iter(columns.values())))
