"""Helpers to run numpy code over the rows of a DataFrame in Arrow batches and to keep results in shared storage."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocorpus.session import new_work_dir

ROWS_OUT = 20_000
# Python workers hold a batch of texts several times over and keep that memory for later tasks, so a batch is bounded by its bytes.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def text_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The values of a text column as UTF-8 bytes; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def task_number() -> int:
    """The number of the running task's partition; the same when the task is repeated."""
    return TaskContext.get().partitionId()


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = ROWS_OUT) -> Iterator[pa.RecordBatch]:
    """Group row tuples into record batches of at most ``size`` rows."""
    columns: list[list] = [[] for _ in schema]
    for row in rows:
        for column, value in zip(columns, row, strict=True):
            column.append(value)
        if len(columns[0]) >= size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
            columns = [[] for _ in schema]
    if columns[0]:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that lost executors cost no recomputation."""
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_hash_bucket(column: str, buckets: int) -> Callable:
    """CRC-32 of an id written as text, modulo ``buckets``; splits rows the same way in every run."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets
