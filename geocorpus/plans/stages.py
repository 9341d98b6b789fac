"""Stage bookkeeping: which stage of which batch is complete, and what is pending.

A stage counts as complete for a batch only if it has a log row with status
``ok`` and a finish time; failed or unfinished rows do not count and repeated
log rows are harmless.  Completions from different runs combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocorpus.sources.tables import daily_batches

STAGES = ("download", "extract", "filter", "hydrate", "merge", "clean", "summary")


def completed(stage_log: DataFrame) -> DataFrame:
    """Distinct (file_name, stage) pairs with a completed record."""
    ok = (F.col("status") == F.lit("ok")) & F.col("finished_at").isNotNull()
    return stage_log.where(ok).select("file_name", "stage").distinct()


def completed_batches(stage_log: DataFrame, stage: str) -> DataFrame:
    """Batch names whose ``stage`` is complete."""
    return completed(stage_log).where(F.col("stage") == F.lit(stage)).select("file_name")


def pending_batches(batch_files: DataFrame, stage_log: DataFrame) -> DataFrame:
    """Daily batches without a completed summary, with the first stage still to run.

    One small aggregate per batch (at most seven stage names each).
    """
    done = completed(stage_log).groupBy("file_name").agg(F.collect_set("stage").alias("__done"))
    days = daily_batches(batch_files).select("file_name", "batch_date", F.col("archive_bytes").isNotNull().alias("has_archive"))
    j = days.join(done, "file_name", "left").withColumn(
        "__done", F.coalesce(F.col("__done"), F.array().cast("array<string>")))
    order = F.array(*[F.lit(s) for s in STAGES])
    next_stage = F.element_at(F.filter(order, lambda s: ~F.array_contains(F.col("__done"), s)), 1)
    return (j.where(~F.array_contains(F.col("__done"), F.lit("summary")))
            .select("file_name", "batch_date", next_stage.alias("next_stage"), "has_archive"))
