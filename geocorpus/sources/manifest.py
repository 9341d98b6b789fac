"""Manifests: which batches a run covers, as small DataFrames built on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocorpus.sources.tables import DAILY_PREFIX, UPDATE_BATCH

DEFAULT_START = "2020-02-01"
DEFAULT_END = "2020-04-30"
DATE_FORMAT = "yyyy-MM-dd"


def date_range(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END,
               date_format: str = DATE_FORMAT) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    A reversed range gives no rows (``sequence`` would count down).
    """
    s = F.to_date(F.lit(start), date_format)
    e = F.to_date(F.lit(end), date_format)
    days = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(days).alias("batch_date"))


def daily_name(day_col, prefix: str = DAILY_PREFIX):
    """Batch name of a day: ``en_geo_`` plus the date as yyyy-MM-dd."""
    return F.concat(F.lit(prefix), F.date_format(day_col, "yyyy-MM-dd"))


def scan_date_range(spark: SparkSession, batch_files: DataFrame, start: str = DEFAULT_START,
                    end: str = DEFAULT_END, date_format: str = DATE_FORMAT) -> DataFrame:
    """The manifest of daily batches: day, batch name, and the archive listed for it."""
    days = date_range(spark, start, end, date_format).select("batch_date", daily_name(F.col("batch_date")).alias("file_name"))
    listed = batch_files.select("file_name", "url", F.col("archive_bytes").isNotNull().alias("__has"))
    return days.join(listed, "file_name", "left").select(
        "batch_date", "file_name", "url", F.coalesce(F.col("__has"), F.lit(False)).alias("has_archive"))


def scan_extra_batch(spark: SparkSession, batch_files: DataFrame, start: str = DEFAULT_START,
                     end: str = DEFAULT_END, include_update: bool = True, extra_name: str = UPDATE_BATCH,
                     date_format: str = DATE_FORMAT) -> DataFrame:
    """The date-range manifest plus one named, undated batch processed like any day."""
    days = scan_date_range(spark, batch_files, start, end, date_format)
    if not include_update:
        return days
    listed = batch_files.select("file_name", "url", F.col("archive_bytes").isNotNull().alias("__has"))
    extra = spark.range(1).select(F.lit(extra_name).alias("file_name")).join(listed, "file_name", "left").select(
        F.lit(None).cast("date").alias("batch_date"), "file_name", "url",
        F.coalesce(F.col("__has"), F.lit(False)).alias("has_archive"))
    return days.unionByName(extra.join(days.select("file_name"), "file_name", "left_anti").select(*days.columns))
