"""Per-batch writers.  Every table is partitioned by ``file_name``.

Stage tables (``write_parquet``) replace only the batches present in the data
written (dynamic partition overwrite).  Exports (``write_id_list`` and
``write_csv``) are written once: batches that the folder already holds are left
as they are.  Spark's commit protocol moves a batch into place as a whole, even
when executors are lost.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocorpus.session import settings
from geocorpus.sources.merged_csv import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

CORPUS_FILE_SCHEMA = "tweet_id bigint, full_text string, is_user_india_based int, file_name string"


# Rows take many times the room of the compressed files they come from, and a task holds all it has read until they are
# sorted or shuffled.  Small splits keep that in memory, whatever the size of the tables.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}

PART_ROWS = 250_000  # rows of a batch that go to one task, about
# Lets a join take tables as ``in_parts`` has divided them, which is by fewer columns than it compares.
JOIN_IN_PARTS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def _dynamic(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop path pattern on its file system (listed on the driver)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [status.getPath().toString() for status in found or []]


def exists(spark: SparkSession, path: str) -> bool:
    """True if ``path``, or anything that matches it, exists on its file system."""
    return bool(matching_paths(spark, path))


def stored_batches(spark: SparkSession, path: str) -> dict[str, str]:
    """The batches that a table partitioned by ``file_name`` holds, with their folders."""
    return {unquote(folder.rsplit("file_name=", 1)[1]): folder for folder in matching_paths(spark, f"{path}/file_name=*")}


def new_batches(df: DataFrame, path: str) -> DataFrame:
    """The rows of batches that the table at ``path`` does not hold yet."""
    return df.where(~F.col("file_name").isin(list(stored_batches(df.sparkSession, path))))


def by_batch(df: DataFrame) -> DataFrame:
    """Group rows of a batch into few files without putting a huge batch in one task.

    The ``rebalance`` hint lets AQE hash on ``file_name``, merge small
    partitions and split oversized ones, so a batch holding a third of all
    rows is still written by many tasks.  Rows are put in the order that the
    writers need here, before columns are derived from them.
    """
    return df.hint("rebalance", "file_name").sortWithinPartitions("file_name")


def count_parts(*tables: DataFrame) -> dict[str, int]:
    """The batches too large for one task, with the number of parts that the largest of ``tables`` needs for them."""
    parts: dict[str, int] = {}
    for rows in tables:
        counts = rows.groupBy("file_name").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("n")).where("n > 1")
        for name, n in counts.collect():
            parts[name] = max(n, parts.get(name, 1))
    return parts


def in_parts(df: DataFrame, key: str, parts: dict[str, int], part: str) -> DataFrame:
    """Send each batch to one task, or to several by ``key`` if ``parts`` names it; column ``part`` tells which.

    With the settings ``JOIN_IN_PARTS``, tables sent like this are joined on ``file_name``, ``part`` and ``key`` where
    they are, and the result is written by batch, without moving rows again.
    """
    sizes = [F.lit(v) for item in parts.items() for v in item]
    n = F.coalesce(F.create_map(*sizes)[F.col("file_name")], F.lit(1)) if parts else F.lit(1)
    return df.withColumn(part, F.pmod(F.xxhash64(key), n)).repartition("file_name", part)


def write_parquet(df: DataFrame, path: str, grouped: bool = False) -> None:
    """Typed per-batch table; only the batches in ``df`` are replaced.  ``grouped`` says that rows are grouped by batch already."""
    _dynamic(df.sparkSession)
    with settings(df.sparkSession, SMALL_SPLITS):
        (df if grouped else by_batch(df)).write.mode("overwrite").partitionBy("file_name").option("compression", "zstd").parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    with settings(df.sparkSession, SMALL_SPLITS):
        df.write.mode("append").parquet(path)


def write_id_list(selected: DataFrame, path: str) -> None:
    """Selected ids, one per line, no header, as exact decimal digits, per batch.

    Rows keep ``seq`` order inside a file and over the files of a large batch.  A batch with no ids
    writes nothing; lists already stored stay as they are.
    """
    _dynamic(selected.sparkSession)
    ids = new_batches(selected, path).where(F.col("tweet_id").isNotNull()).select(
        "file_name", "seq", F.col("tweet_id").cast("string").alias("value"))
    with settings(selected.sparkSession, SMALL_SPLITS):
        (ids.repartitionByRange("file_name", "seq").sortWithinPartitions("file_name", "seq").drop("seq")
         .write.mode("overwrite").partitionBy("file_name").text(path))


def nested_as_json(df: DataFrame) -> DataFrame:
    """Struct, array and map columns as JSON text, for flat formats such as CSV."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, grouped: bool = False, compression: str = "none") -> None:
    """CSV per batch with a header; quotes doubled, newlines kept in quoted cells; batches already stored stay.

    ``grouped`` says that the rows come from files of one batch each, so that they needn't be moved to get few files.
    """
    _dynamic(df.sparkSession)
    rows = nested_as_json(new_batches(df, path))
    with settings(df.sparkSession, SMALL_SPLITS):
        (rows if grouped else by_batch(rows)).write.mode("overwrite").partitionBy("file_name").options(**CSV_WRITE_OPTIONS).csv(path, compression=compression)


def read_corpus_csv(spark: SparkSession, path: str, batches: list[str] | None = None) -> DataFrame:
    """Corpus rows back from the per-batch CSV files, typed; pruned to ``batches`` if given."""
    if not exists(spark, path):
        return spark.createDataFrame([], CORPUS_FILE_SCHEMA).select("file_name", "tweet_id", "full_text", "is_user_india_based")
    df = spark.read.schema(CORPUS_FILE_SCHEMA).options(**CSV_READ_OPTIONS).option("basePath", path).csv(path)
    if batches is not None:
        df = df.where(F.col("file_name").isin(batches))
    return df.select("file_name", "tweet_id", "full_text", "is_user_india_based")


def append_summary(summary: DataFrame, path: str) -> DataFrame:
    """Append summary rows of batches the cumulative summary lacks; returns the rows appended.

    Each appended part file carries its own header line (read back with
    ``header=true``, every part's header is skipped), so the header is
    written exactly when a part is new and never as data.
    """
    spark = summary.sparkSession
    if exists(spark, path):
        stored = spark.read.schema(summary.schema).options(**CSV_READ_OPTIONS).csv(path)
        summary = summary.join(stored.select("file_name"), "file_name", "left_anti")
    # Fix the rows (one per batch) before appending to the folder they were
    # compared against.
    summary = summary.checkpoint(eager=True)
    summary.coalesce(1).write.mode("append").options(**CSV_WRITE_OPTIONS).csv(path)
    return summary


def read_summary(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def replace_batches(spark: SparkSession, table_path: str, incoming: DataFrame, batches: list[str]) -> None:
    """Make each batch in ``batches`` hold exactly its ``incoming`` rows.

    Batches with incoming rows are replaced by a dynamic-partition overwrite; stored batches without any
    are overwritten with an empty file.  Other batches are untouched.
    """
    incoming = incoming.checkpoint()
    write_parquet(incoming, table_path)
    have = {r[0] for r in incoming.select("file_name").distinct().collect()}
    for name, folder in stored_batches(spark, table_path).items():
        if name in batches and name not in have:
            incoming.drop("file_name").limit(0).write.mode("overwrite").parquet(folder)
