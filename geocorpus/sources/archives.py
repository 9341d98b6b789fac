"""Read zipped batch archives as numbered raw lines, on the executors.

Spark's file readers do not open zip archives, so archive listing is done by
the ``binaryFile`` source with only ``path`` and ``length`` selected (the
content column is pruned, nothing is loaded), one archive per task after a
repartition, and each task streams its archive's members through Python's
``zipfile`` in bounded Arrow batches.  No archive is ever held whole in memory
and nothing passes through the driver.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = pa.schema([("file_name", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), ("line", pa.binary())])
BATCH_BYTES = 16 << 20


def _open(path: str):
    """Open an archive for random access through Arrow's file systems (local, HDFS, S3, GCS)."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return fs.LocalFileSystem().open_input_file(path)
    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _archive_lines(path: str, file_name: str, only: str | None) -> Iterator[pa.RecordBatch]:
    """Numbered lines of one member of an archive, or of all, in batches of about ``BATCH_BYTES``.

    Lines are split on ``\\n`` only and keep their bytes as stored; a final newline starts no further line.
    """
    with _open(path) as raw, zipfile.ZipFile(raw) as archive:
        for info in archive.infolist():
            if info.is_dir() or only not in (None, info.filename):
                continue
            with archive.open(info) as member:
                lines, size, first = [], 0, 0
                for line in member:
                    lines.append(line.removesuffix(b"\n"))
                    size += len(line) + 16
                    if size >= BATCH_BYTES:
                        yield _batch(file_name, info.filename, first, lines)
                        lines, size, first = [], 0, first + len(lines)
                if lines:
                    yield _batch(file_name, info.filename, first, lines)


def _batch(file_name: str, member: str, first: int, lines: list[bytes]) -> pa.RecordBatch:
    n = len(lines)
    return pa.record_batch([pa.array([file_name] * n), pa.array([member] * n), pa.array(range(first, first + n), pa.int64()),
                            pa.array(lines, pa.binary())], schema=_SCHEMA)


def read_archive_lines(spark: SparkSession, path: str, batch_files: DataFrame | None = None) -> DataFrame:
    """The lines of the zip archives under ``path``, one archive per task at a time.

    Columns: ``file_name`` (archive name without ``.zip``), ``member``, ``line_no`` (from 0 in its
    member) and ``line``.  With ``batch_files`` (``file_name``, ``member_name``) only the archives listed there are
    opened, and only their data member is read; a listed batch without an archive has no lines.
    """
    name = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"(?i)\.zip\z", "")
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
                .select("path", name.alias("file_name")))
    if batch_files is None:
        archives = archives.withColumn("member", F.lit(None).cast("string"))
    else:
        archives = archives.join(batch_files.select("file_name", F.col("member_name").alias("member")), "file_name")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _archive_lines(row["path"], row["file_name"], row["member"])

    spread = archives.select("path", "file_name", "member").repartition(max(1, spark.sparkContext.defaultParallelism), "path")
    lines = spread.mapInArrow(expand, "file_name string, member string, line_no bigint, line binary")
    return lines.withColumn("line", F.col("line").cast("string"))


def scan_zipped_jsonl(lines: DataFrame, batch_files: DataFrame) -> DataFrame:
    """The data member of each listed batch as numbered raw lines.

    ``lines`` are raw archive lines (as ``read_archive_lines`` gives).  The
    data member of a batch is its ``member_name`` in the batch list; other
    members, such as notes, are dropped.  Lines are kept exactly as stored.
    The batch list is one row per day and is broadcast.
    """
    members = F.broadcast(batch_files.select("file_name", F.col("member_name").alias("member")))
    return lines.join(members, ["file_name", "member"], "left_semi").select(
        "file_name", F.col("line_no").alias("seq"), "line")
