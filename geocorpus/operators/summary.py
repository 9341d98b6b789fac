"""Per-batch counts: the batch summary and its parts, the merged-table profile.

Every count is grouped by ``file_name``.  The aggregates are partial on the
map side, so whatever the batch sizes, each task sends one small row per batch
through the shuffle.  The summary starts from the batch list, so a batch with
no posts still gets a row of zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocorpus.functions import locations as L
from geocorpus.operators.corpus import text_facts
from geocorpus.operators.dedup import dedup_keep_first
from geocorpus.schemas import author_flag, mention_flag, summary_names


def _flagged_deduped(posts: DataFrame, country: str, label: str) -> DataFrame:
    """Deduplicated posts reduced to the key and both flags before the shuffle."""
    slim = posts.select("file_name", "seq", "tweet_id",
                        L.author_in_country(country).alias(author_flag(label)),
                        L.mentions_country(country).alias(mention_flag(label)))
    return dedup_keep_first(slim)


def _zero_fill(manifest: DataFrame, parts: list[DataFrame], cols: list[str], null_for_zero: bool) -> DataFrame:
    """Left-join per-batch counts onto the batch list; absent counts become 0
    (or null with ``null_for_zero``, as a spreadsheet of the original job shows)."""
    out = manifest.select("file_name")
    for part in parts:
        out = out.join(part, "file_name", "left")
    fill = (lambda c: F.nullif(F.coalesce(F.col(c), F.lit(0)), F.lit(0))) if null_for_zero else \
        (lambda c: F.coalesce(F.col(c), F.lit(0)))
    return out.select("file_name", *[fill(c).cast("bigint").alias(c) for c in cols])


def post_counts(deduped_flagged: DataFrame, label: str = "india") -> DataFrame:
    """Counts over deduplicated posts: total, mentioning, not mentioning."""
    total, specific, outside = summary_names(label)[:3]
    flag = F.col(mention_flag(label))
    return deduped_flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias(total),
        F.count_if(flag == 1).alias(specific),
        F.count_if(flag == 0).alias(outside))


def summary_counts(deduped_flagged: DataFrame, wanted: DataFrame, texts: DataFrame, label: str = "india") -> DataFrame:
    """The seven counts per batch, in one aggregate over deduplicated posts with both flags.

    ``wanted`` holds the ids (``id``) of all posts that mention the country; ids of other posts do no harm.
    Only their texts are cleaned, each once, and reduced to one row of facts per id before the join.  So repeated
    records count once each, as joined rows would, while a hot id costs one row.
    """
    total, specific, outside, with_text, without_text, local, other = summary_names(label)
    facts = text_facts(texts.select("id", "full_text").join(wanted.distinct(), "id", "left_semi"))
    chosen, author = F.col(mention_flag(label)) == 1, F.col(author_flag(label))
    rows = deduped_flagged.join(facts, (F.col("tweet_id") == F.col("__fact_id")) & chosen, "left")

    def added(name: str, where: F.Column = chosen) -> F.Column:
        return F.sum(F.when(where, F.coalesce(name, F.lit(0))).otherwise(0))

    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias(total), F.count_if(chosen).alias(specific), F.count_if(~chosen).alias(outside),
        added("__n_with_text").alias(with_text),
        (added("__n_null_text") + F.count_if(chosen & F.col("__fact_id").isNull())).alias(without_text),
        added("__n_kept", author == 1).alias(local), added("__n_kept", author == 0).alias(other))


def batch_summary(manifest: DataFrame, posts: DataFrame, texts: DataFrame, country: str = "in",
                  label: str = "india", null_for_zero: bool = False) -> DataFrame:
    """One row per batch of ``manifest``: the seven counts of the corpus job."""
    wanted = posts.where(L.mentions_country(country) == 1).select(F.col("tweet_id").alias("id"))
    counts = summary_counts(_flagged_deduped(posts, country, label), wanted, texts, label)
    return _zero_fill(manifest, [counts], list(summary_names(label)), null_for_zero)


def count_posts(manifest: DataFrame, posts: DataFrame) -> DataFrame:
    """Deduplicated posts per batch."""
    deduped = dedup_keep_first(posts.select("file_name", "seq", "tweet_id"))
    counts = deduped.groupBy("file_name").agg(F.count(F.lit(1)).alias("total_tweets"))
    return _zero_fill(manifest, [counts], ["total_tweets"], False)


def count_by_mention(manifest: DataFrame, posts: DataFrame, country: str = "in", label: str = "india") -> DataFrame:
    """Deduplicated posts per batch that do and do not mention the country."""
    names = list(summary_names(label)[1:3])
    counts = post_counts(_flagged_deduped(posts, country, label), label).select("file_name", *names)
    return _zero_fill(manifest, [counts], names, False)


def count_text_coverage(manifest: DataFrame, posts: DataFrame, texts: DataFrame, country: str = "in",
                        label: str = "india") -> DataFrame:
    """Joined rows per batch with and without raw text."""
    names = list(summary_names(label)[3:5])
    return batch_summary(manifest, posts, texts, country, label).select("file_name", *names)


def count_by_author(manifest: DataFrame, corpus: DataFrame, label: str = "india") -> DataFrame:
    """Corpus rows per batch whose author is and is not in the country."""
    local, other = summary_names(label)[5:]
    flag = F.col(author_flag(label))
    counts = corpus.groupBy("file_name").agg(F.count_if(flag == 1).alias(local), F.count_if(flag == 0).alias(other))
    return _zero_fill(manifest, [counts], [local, other], False)


def profile_merged(merged: DataFrame, label: str = "india") -> DataFrame:
    """Row count, frequency of each flag value and rows lacking text, as metric rows."""
    a, m = author_flag(label), mention_flag(label)
    one = merged.agg(
        F.count(F.lit(1)).alias("rows|all"),
        F.count_if(F.col(m) == 0).alias(f"{m}|0"),
        F.count_if(F.col(m) == 1).alias(f"{m}|1"),
        F.count_if(F.col(a) == 0).alias(f"{a}|0"),
        F.count_if(F.col(a) == 1).alias(f"{a}|1"),
        F.count_if(F.col("full_text").isNull()).alias("null_full_text|all"))
    long = one.unpivot([], one.columns, "metric_label", "count")
    parts = F.split(F.col("metric_label"), r"\|")
    return long.select(parts[0].alias("metric"), parts[1].alias("value_label"), F.col("count").cast("bigint"))
