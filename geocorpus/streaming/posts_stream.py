"""The corpus job over batch files that arrive as a stream.

Batch files land in a folder and are picked up by Spark's file source a few
files per micro-batch.  Every micro-batch is handled by ``foreachBatch`` with
plain batch operators, and everything it writes goes to a folder named after
its epoch, written with overwrite: if a micro-batch is replayed after a
failure (same epoch, same files, as recorded in the checkpoint's offset log),
it rewrites the same folder, so each output row lands exactly once.

Dedup state is the set of (file_name, tweet_id) keys already emitted, stored
by batch and epoch.  A micro-batch lists and reads only the folders of its own
batches, so once a batch has been read completely its keys are never touched
again.

Final tables are the union of all epoch folders, summed per key where a
micro-batch emits partial counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geocorpus.functions import locations as FL
from geocorpus.llm.hot_keys import likely_in
from geocorpus.operators import corpus as C
from geocorpus.operators.dedup import dedup_keep_first
from geocorpus.operators.summary import summary_counts
from geocorpus.operators.updates import base_locations, latest_updates, upsert_locations
from geocorpus.schemas import POSTS, summary_names
from geocorpus.sinks import batches as K
from geocorpus.sources import jsonl as J

LINES_SCHEMA = "file_name string, member string, line_no bigint, line string"


def read_post_files(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Posts as a stream of Parquet batch files, oldest file first."""
    return (spark.readStream.schema(POSTS).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false").parquet(source_dir))


def read_line_files(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw archive lines as a stream of Parquet files, oldest file first."""
    return (spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false").parquet(source_dir))


def epoch_path(root: str, name: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/{name}/epoch={epoch}"


def write_epoch(df: DataFrame, root: str, name: str, epoch: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows to its epoch folder, replacing any earlier attempt."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(epoch_path(root, name, epoch))


def read_epochs(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All rows written so far under ``name``."""
    path = f"{root.rstrip('/')}/{name}"
    if not K.exists(spark, path):
        return spark.createDataFrame([], schema).withColumn("epoch", F.lit(None).cast("int"))
    return spark.read.option("basePath", path).parquet(path)


def new_first_rows(batch: DataFrame, root: str, epoch: int) -> DataFrame:
    """Rows of this micro-batch that are the first of their (file_name, tweet_id).

    Deduplicates inside the micro-batch, then drops keys emitted by earlier
    epochs of the same batches.  The kept keys are recorded for this epoch.
    """
    spark = batch.sparkSession
    first = dedup_keep_first(batch)
    names = [r[0] for r in first.select("file_name").distinct().collect()]
    path = f"{root.rstrip('/')}/keys"
    folders = [folder for name, folder in K.stored_batches(spark, path).items() if name in names]
    schema = "tweet_id bigint, file_name string, epoch bigint"
    stored = spark.read.schema(schema).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], schema)
    seen = stored.where(F.col("epoch") < epoch).select("file_name", "tweet_id")
    fresh = first.join(seen, first["file_name"].eqNullSafe(seen["file_name"])
                       & first["tweet_id"].eqNullSafe(seen["tweet_id"]), "left_anti")
    fresh = fresh.checkpoint(eager=True)
    (fresh.select("tweet_id", "file_name", F.lit(epoch).alias("epoch")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_name", "epoch").parquet(path))
    return fresh


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str,
               available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` over every micro-batch with progress in ``checkpoint_dir``."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


# Handlers ----------------------------------------------------------------

def dedup_handler(root: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(new_first_rows(batch, root, epoch), root, "dedup", epoch)
    return handle


def corpus_handler(root: str, texts: DataFrame, country: str = "in", label: str = "india") -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, epoch: int) -> None:
        kept = new_first_rows(batch, root, epoch)
        sel = C.filter_country_posts(kept, country).select(
            "file_name", "tweet_id", FL.author_in_country(country).alias(f"is_user_{label}_based"))
        ids = sel.select(F.col("tweet_id").alias("id"))
        txt = likely_in(texts, ids, "id").select(F.col("id").alias("__text_id"), "full_text")
        joined = sel.join(txt, sel["tweet_id"] == txt["__text_id"], "left").drop("__text_id")
        write_epoch(C.clean_corpus(joined, label), root, "corpus", epoch, partition_by="file_name")
    return handle


def summary_handler(root: str, texts: DataFrame, country: str = "in", label: str = "india") -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, epoch: int) -> None:
        kept = new_first_rows(batch, root, epoch)
        flagged = kept.select("file_name", "tweet_id",
                              FL.author_in_country(country).alias(f"is_user_{label}_based"),
                              FL.mentions_country(country).alias(f"is_tweet_locations_inc_{label}"))
        wanted = flagged.where(F.col(f"is_tweet_locations_inc_{label}") == 1).select(F.col("tweet_id").alias("id"))
        write_epoch(summary_counts(flagged, wanted, texts, label), root, "summary_parts", epoch)
    return handle


def hourly_handler(root: str, country: str = "in") -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, epoch: int) -> None:
        kept = new_first_rows(batch, root, epoch).where(F.col("created_at").isNotNull())
        parts = kept.groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
            F.count(F.lit(1)).alias("posts"), F.count_if(FL.mentions_country(country) == 1).alias("india_posts"))
        write_epoch(parts, root, "hourly_parts", epoch)
    return handle


def place_update_handler(root: str) -> Callable[[DataFrame, int], None]:
    """Per micro-batch, the last valid line per id (with its position); bad lines go to ``quarantine``.

    The current location is merged from these rows on reading, so a micro-batch never rewrites the whole table.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        # The few files of a micro-batch are dealt over all cores, and each line is parsed once.
        tasks = batch.sparkSession.sparkContext.defaultParallelism
        parsed = J.parse_lines(J.data_lines(batch).repartition(tasks, "line_no")).checkpoint()
        write_epoch(J.bad_lines(parsed), root, "quarantine", epoch)
        scanned = J.good_lines(parsed)
        w = Window.partitionBy("tweet_id").orderBy(F.col("seq").desc())
        last = scanned.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")
        write_epoch(last, root, "place_updates", epoch)
    return handle


# Final tables ------------------------------------------------------------

def final_dedup(spark: SparkSession, root: str) -> DataFrame:
    cols = [f.name for f in POSTS.fields]
    return read_epochs(spark, root, "dedup", POSTS.simpleString()).select(*cols)


def final_corpus(spark: SparkSession, root: str, label: str = "india") -> DataFrame:
    schema = f"file_name string, tweet_id bigint, full_text string, is_user_{label}_based int"
    return read_epochs(spark, root, "corpus", schema).select(
        "file_name", "tweet_id", "full_text", f"is_user_{label}_based")


def final_summary(spark: SparkSession, root: str, label: str = "india") -> DataFrame:
    names = list(summary_names(label))
    schema = "file_name string, " + ", ".join(f"{n} bigint" for n in names)
    parts = read_epochs(spark, root, "summary_parts", schema)
    return parts.groupBy("file_name").agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def final_hourly(spark: SparkSession, root: str) -> DataFrame:
    parts = read_epochs(spark, root, "hourly_parts", "hour timestamp, posts bigint, india_posts bigint")
    return parts.groupBy("hour").agg(F.sum("posts").cast("bigint").alias("posts"),
                                     F.sum("india_posts").cast("bigint").alias("india_posts"))


def final_place_updates(spark: SparkSession, root: str, posts: DataFrame) -> DataFrame:
    """Current location per id: base rows upserted with the last valid update line per id."""
    path = f"{root.rstrip('/')}/place_updates"
    base = base_locations(posts)
    if not K.exists(spark, path):
        return upsert_locations(base, base.limit(0))
    deltas = spark.read.option("basePath", path).parquet(path).drop("epoch")
    return upsert_locations(base, latest_updates(deltas))


def quarantine_stream(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Bad data lines appended to a Parquet folder through Spark's exactly-once file sink."""
    bad = J.quarantine_bad_lines(lines)
    w = (bad.writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
