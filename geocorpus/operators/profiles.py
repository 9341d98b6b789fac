"""Profiles of posts and text records: who mentions what, where, when, how often.

Shared plan habits:

* Posts are deduplicated once and reduced to the columns a profile reads
  before the dedup shuffle (Catalyst prunes the Parquet scan to match).
* Per-id text facts (rows, non-null rows, rows that survive cleaning) are
  aggregated on the text table first, map-side combined, so the later join
  is one row per id on each side and a repeated or hot id cannot multiply it.
* Rankings use ``orderBy(...).limit(k)``, a distributed top-k; the row number
  is then taken over at most k rows.
* The batch list is a fixed, calendar-bounded table (one row per day), the
  only side ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocorpus.functions import locations as L
from geocorpus.functions.text import clean_text, code_point_length
from geocorpus.operators.corpus import selected_posts, with_text_facts
from geocorpus.operators.dedup import dedup_keep_first
from geocorpus.operators.summary import _zero_fill


def _codes(col: str = "tweet_locations") -> Column:
    return F.col(col).getField("country_code")


def distinct_codes(col: str = "tweet_locations") -> Column:
    """Distinct non-null country codes of a location list (empty for a null list)."""
    return F.coalesce(F.array_distinct(F.filter(_codes(col), lambda c: c.isNotNull())),
                      F.array().cast("array<string>"))


def mention_country_counts(posts: DataFrame) -> DataFrame:
    """Per batch and mentioned code (exact), deduplicated posts listing it at least once."""
    d = dedup_keep_first(posts.select("file_name", "seq", "tweet_id", "tweet_locations"))
    return (d.select("file_name", F.explode(distinct_codes()).alias("country_code"))
            .groupBy("file_name", "country_code").agg(F.count(F.lit(1)).alias("posts")))


def author_mention_matrix(posts: DataFrame) -> DataFrame:
    """Author country code against each distinct mentioned code, over all batches."""
    d = dedup_keep_first(posts.select("file_name", "seq", "tweet_id", "user_location", "tweet_locations"))
    codes = distinct_codes()
    mentioned = F.when(F.size(codes) > 0, codes).otherwise(F.array(F.lit(None).cast("string")))
    return (d.select(L.location_field("user_location", "country_code").alias("author_code"),
                     F.explode(mentioned).alias("mentioned_code"))
            .groupBy("author_code", "mentioned_code").agg(F.count(F.lit(1)).alias("posts")))


def all_country_summary(posts: DataFrame, texts: DataFrame) -> DataFrame:
    """The batch summary for every mentioned country code at once.

    Text facts are joined per post (one row per post), then each post is
    spread over its distinct codes; no joined row is materialised.
    """
    d = dedup_keep_first(posts.select("file_name", "seq", "tweet_id", "user_location", "tweet_locations"))
    d = d.select("file_name", "tweet_id", L.location_field("user_location", "country_code").alias("author_code"),
                 distinct_codes().alias("codes")).where(F.size("codes") > 0)
    per_post = with_text_facts(d, texts)
    spread = per_post.select("file_name", "author_code", "with_text_rows", "without_text_rows", "corpus_rows",
                             F.explode("codes").alias("country_code"))
    local = F.coalesce(F.col("author_code") == F.col("country_code"), F.lit(False))
    return spread.groupBy("file_name", "country_code").agg(
        F.count(F.lit(1)).alias("specific_posts"),
        F.sum("with_text_rows").cast("bigint").alias("with_text"),
        F.sum("without_text_rows").cast("bigint").alias("without_text"),
        F.sum("corpus_rows").cast("bigint").alias("corpus_rows"),
        F.sum(F.when(local, F.col("corpus_rows")).otherwise(F.lit(0))).cast("bigint").alias("corpus_local_authors"))


def location_field_coverage(manifest: DataFrame, posts: DataFrame) -> DataFrame:
    """Per batch, deduplicated posts carrying each kind of location signal."""
    d = dedup_keep_first(posts.select("file_name", "seq", "tweet_id", "user_location", "geo", "place", "tweet_locations"))
    has = {
        "u": L.location_field("user_location", "country_code").isNotNull(),
        "g": L.location_field("geo", "country_code").isNotNull(),
        "p": L.location_field("place", "country_code").isNotNull(),
        "m": F.coalesce(F.exists("tweet_locations", lambda e: e.isNotNull()), F.lit(False)),
    }
    flags = d.select("file_name", *[v.alias(k) for k, v in has.items()])
    counts = flags.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if("u").alias("with_user_country"),
        F.count_if("g").alias("with_geo_country"),
        F.count_if("p").alias("with_place_country"),
        F.count_if("m").alias("with_mentions"),
        F.count_if(~(F.col("u") | F.col("g") | F.col("p") | F.col("m"))).alias("no_location"))
    cols = ["posts", "with_user_country", "with_geo_country", "with_place_country", "with_mentions", "no_location"]
    return _zero_fill(manifest, [counts], cols, False)


def _country_places(posts: DataFrame, field: str, country: str) -> DataFrame:
    """Distinct (post, normalised place name) pairs over list elements in ``country``."""
    d = dedup_keep_first(posts.select("file_name", "seq", "tweet_id", "tweet_locations"))
    elems = d.select("file_name", "seq", F.explode("tweet_locations").alias("e")).where(
        F.col("e.country_code") == F.lit(country))
    names = elems.select("file_name", "seq", L.normalise_name(F.col("e").getField(field)).alias(field))
    return names.where(F.col(field).isNotNull() & (F.col(field) != F.lit(""))).distinct()


def state_mentions_india(posts: DataFrame, country: str = "in") -> DataFrame:
    """Per batch and normalised state, deduplicated posts mentioning it within the country."""
    return (_country_places(posts, "state", country)
            .groupBy("file_name", "state").agg(F.count(F.lit(1)).alias("posts")))


def rank_top(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k (a distributed top-k;
    the numbering window sees at most ``k`` rows)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *top.columns)


def top_mentioned_cities(posts: DataFrame, country: str = "in", k: int = 10) -> DataFrame:
    """The ``k`` cities in the country mentioned by most deduplicated posts."""
    counts = _country_places(posts, "city", country).groupBy("city").agg(F.count(F.lit(1)).alias("posts"))
    return rank_top(counts, k, [F.col("posts").desc(), F.col("city").asc()])


def daily_share(manifest_dated: DataFrame, posts: DataFrame, country: str = "in", window_days: int = 7) -> DataFrame:
    """Per daily batch: total and mentioning posts, their share, and the trailing share.

    The trailing window is computed by spreading each day's counts to the
    next ``window_days - 1`` days and grouping, which stays distributed.
    """
    d = dedup_keep_first(posts.select("file_name", "seq", "tweet_id", "tweet_locations"))
    counts = d.groupBy("file_name").agg(F.count(F.lit(1)).alias("total"),
                                         F.count_if(L.mentions_country(country) == 1).alias("specific"))
    days = manifest_dated.select("file_name", "batch_date").join(counts, "file_name", "left").select(
        "batch_date", "file_name", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("specific", F.lit(0)).cast("bigint").alias("specific"))
    spread = days.select(F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("k"), "batch_date",
                         "total", "specific").select(F.date_add("batch_date", F.col("k")).alias("batch_date"),
                                                      "total", "specific")
    trailing = spread.groupBy("batch_date").agg(F.sum("specific").alias("s7"), F.sum("total").alias("t7"))
    out = days.join(trailing, "batch_date", "left")
    return out.select("batch_date", "file_name", "total", "specific",
                      F.when(F.col("total") > 0, F.col("specific") / F.col("total")).alias("share"),
                      F.when(F.col("t7") > 0, F.col("s7") / F.col("t7")).alias("share_7d"))


def late_posts_by_file(manifest_dated: DataFrame, posts: DataFrame) -> DataFrame:
    """Per daily batch: posts made before / after the batch day and the largest lateness in hours.

    The batch list is one row per day (fixed, calendar-bounded), so it is
    broadcast; the post side is never shuffled for this join.
    """
    d = dedup_keep_first(posts.select("file_name", "seq", "tweet_id", "created_at"))
    dated = d.join(F.broadcast(manifest_dated.select("file_name", "batch_date")), "file_name")
    day = F.to_date(F.col("created_at"))
    late = F.col("created_at").isNotNull() & (day < F.col("batch_date"))
    early = F.col("created_at").isNotNull() & (day > F.col("batch_date"))
    start = F.to_timestamp(F.col("batch_date"))
    hours = (F.unix_micros(start) - F.unix_micros(F.col("created_at"))) / F.lit(3.6e9)
    counts = dated.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(late).alias("late_posts"),
        F.count_if(early).alias("early_posts"), F.max(F.when(late, hours)).alias("max_late_hours"))
    base = _zero_fill(manifest_dated, [counts.drop("max_late_hours")], ["posts", "late_posts", "early_posts"], False)
    return base.join(counts.select("file_name", "max_late_hours"), "file_name", "left")


def cross_file_repeats(posts: DataFrame) -> DataFrame:
    """Non-null ids present in two or more batches."""
    pairs = posts.where(F.col("tweet_id").isNotNull()).select("tweet_id", "file_name").distinct()
    g = pairs.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("n_files"), F.min("file_name").alias("first_file"),
                                      F.max("file_name").alias("last_file"))
    return g.where(F.col("n_files") >= 2)


def duplicate_profile(manifest: DataFrame, posts: DataFrame, country: str = "in") -> DataFrame:
    """Per batch: rows, distinct ids, repeated rows, ids whose copies disagree on
    mentioned locations, and ids whose country mention flips between copies.

    Lists are compared through their JSON text (the schema is fixed, so equal
    lists give equal text and a null list its own marker), which keeps the
    per-id aggregate on plain strings.
    """
    key = F.coalesce(F.to_json("tweet_locations"), F.lit("null"))
    per_id = posts.groupBy("file_name", "tweet_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min(key) != F.max(key)).alias("conflict"),
        (F.min(L.mentions_country(country)) != F.max(L.mentions_country(country))).alias("flip"))
    nn = F.col("tweet_id").isNotNull()
    counts = per_id.groupBy("file_name").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(nn & F.col("conflict")).alias("conflicting_ids"),
        F.count_if(nn & F.col("flip")).alias("flipped_ids"))
    counts = counts.withColumn("repeated_rows", F.col("rows") - F.col("distinct_ids"))
    return _zero_fill(manifest, [counts], ["rows", "distinct_ids", "repeated_rows", "conflicting_ids", "flipped_ids"], False)


def content_id_conflicts(texts: DataFrame) -> DataFrame:
    """Text ids with two or more records: how many, how many distinct, same text or not."""
    whole = F.struct(*[F.col(c) for c in texts.columns])
    text_key = F.coalesce(F.concat(F.lit("t:"), F.col("full_text")), F.lit("null"))
    g = texts.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(whole).alias("n_distinct"),
        (F.min(text_key) == F.max(text_key)).alias("same_text"),
        F.max("retweet_count").alias("max_retweet_count"))
    return g.where(F.col("n_rows") >= 2)


def missing_content_ids(posts: DataFrame, texts: DataFrame, country: str = "in") -> DataFrame:
    """Selected posts (non-null id) with no text record at all."""
    sel = selected_posts(posts.select("file_name", "seq", "tweet_id", "tweet_locations"), country)
    sel = sel.where(F.col("tweet_id").isNotNull()).select("file_name", "tweet_id")
    ids = texts.select(F.col("id").alias("__id"))
    return sel.join(ids, sel["tweet_id"] == ids["__id"], "left_anti")


def top_authors(posts: DataFrame, country: str = "in", k: int = 20) -> DataFrame:
    """The ``k`` authors with most deduplicated posts and how many mention the country.

    The hot-author case is an ordinary partial aggregate: each task
    pre-counts its rows per author before the shuffle.
    """
    d = dedup_keep_first(posts.select("file_name", "seq", "tweet_id", "user_id", "tweet_locations"))
    total = posts.select("file_name", "tweet_id").distinct().agg(F.count(F.lit(1))).scalar()
    per = d.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(L.mentions_country(country) == 1).alias("india_posts"))
    top = rank_top(per, k, [F.col("posts").desc(), F.col("user_id").asc()])
    return top.select("rank", "user_id", "posts", "india_posts", (F.col("posts") / total).alias("share_of_all"))


def author_home_country(posts: DataFrame) -> DataFrame:
    """Per author, the most frequent profile country code (ties to the smallest)."""
    d = dedup_keep_first(posts.select("file_name", "seq", "tweet_id", "user_id", "user_location"))
    code = L.location_field("user_location", "country_code")
    per = (d.where(F.col("user_id").isNotNull() & code.isNotNull())
           .groupBy("user_id", code.alias("code")).agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("user_id")
    ranked = per.select("user_id", "code", "n", F.sum("n").over(w).alias("posts_with_code"),
                        F.row_number().over(w.orderBy(F.col("n").desc(), F.col("code").asc())).alias("r"))
    return ranked.where(F.col("r") == 1).select(
        "user_id", F.col("code").alias("home_code"), F.col("posts_with_code").cast("bigint"),
        (F.col("n") / F.col("posts_with_code")).alias("agreement"))


def content_orphans(posts: DataFrame, texts: DataFrame) -> DataFrame:
    """Text ids that match no post id in any batch, with their record counts."""
    ids = posts.where(F.col("tweet_id").isNotNull()).select(F.col("tweet_id").alias("__pid"))
    orphans = texts.select("id").join(ids, F.col("id") == F.col("__pid"), "left_anti")
    return orphans.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))


def hydration_rate_by_file(manifest: DataFrame, posts: DataFrame, texts: DataFrame, country: str = "in") -> DataFrame:
    """Per batch: selected ids, ids with at least one text record, and their ratio."""
    sel = selected_posts(posts.select("file_name", "seq", "tweet_id", "tweet_locations"), country)
    sel = sel.where(F.col("tweet_id").isNotNull()).select("file_name", "tweet_id").distinct()
    ids = texts.select(F.col("id").alias("__id")).distinct()
    j = sel.join(ids, sel["tweet_id"] == ids["__id"], "left")
    counts = j.groupBy("file_name").agg(F.count(F.lit(1)).alias("selected_ids"), F.count("__id").alias("found_ids"))
    out = _zero_fill(manifest, [counts], ["selected_ids", "found_ids"], False)
    return out.withColumn("rate", F.when(F.col("selected_ids") > 0, F.col("found_ids") / F.col("selected_ids")))


def content_lang_mix(joined_matched: DataFrame) -> DataFrame:
    """Per batch and stored language (null its own group), joined rows with a record."""
    return joined_matched.groupBy("file_name", "lang").agg(F.count(F.lit(1)).alias("rows"))


def empty_after_clean(joined: DataFrame) -> DataFrame:
    """Joined rows whose raw text exists but cleans to nothing."""
    return (joined.where(F.col("full_text").isNotNull() & (clean_text("full_text") == F.lit("")))
            .select("file_name", "tweet_id", F.col("full_text").alias("raw_text")))


def retweet_share(manifest: DataFrame, joined: DataFrame) -> DataFrame:
    """Per batch: corpus rows, those whose raw text starts with 'RT @', and the share."""
    kept = F.coalesce(clean_text("full_text") != F.lit(""), F.lit(False))
    rows = joined.select("file_name", kept.alias("kept"), F.col("full_text").startswith("RT @").alias("rt"))
    counts = rows.groupBy("file_name").agg(F.count_if("kept").alias("corpus_rows"),
                                           F.count_if(F.col("kept") & F.col("rt")).alias("retweets"))
    out = _zero_fill(manifest, [counts], ["corpus_rows", "retweets"], False)
    return out.withColumn("share", F.when(F.col("corpus_rows") > 0, F.col("retweets") / F.col("corpus_rows")))


def text_length_by_file(joined: DataFrame) -> DataFrame:
    """Per batch with corpus rows: cleaned length range and mean, and the raw mean.

    Conditional aggregates instead of a filter on the cleaned length, so the
    cleaning chain is evaluated once per row.
    """
    rows = joined.select("file_name", code_point_length(clean_text("full_text")).alias("n"),
                         code_point_length("full_text").alias("raw_n"))
    kept = F.col("n") > 0
    g = rows.groupBy("file_name").agg(
        F.count_if(kept).alias("rows"), F.min(F.when(kept, F.col("n"))).cast("bigint").alias("min_len"),
        F.max(F.when(kept, F.col("n"))).cast("bigint").alias("max_len"),
        F.avg(F.when(kept, F.col("n"))).alias("mean_len"), F.avg(F.when(kept, F.col("raw_n"))).alias("raw_mean_len"))
    return g.where(F.col("rows") > 0)
