"""Read the job's input tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTS = "geo_posts"
TEXTS = "tweet_texts"
POST_LINES = "post_lines"
MERGED_CHECKPOINT = "merged_checkpoint"
BATCH_FILES = "batch_files"
STAGE_RUNS = "stage_runs"

DAILY_PREFIX = "en_geo_"
UPDATE_BATCH = "geo_place_update_11_6_2020"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One dataset ``<folder>/<name>.parquet``; columns and filters are pruned at the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, POSTS)


def texts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, TEXTS)


def post_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, POST_LINES)


def merged_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, MERGED_CHECKPOINT)


def batch_files(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, BATCH_FILES)


def stage_runs(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, STAGE_RUNS)


def daily_batches(batch_files_df: DataFrame) -> DataFrame:
    """The dated daily batches of the batch list (``en_geo_<date>``)."""
    return batch_files_df.where(F.col("file_name").startswith(DAILY_PREFIX))
