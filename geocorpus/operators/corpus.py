"""Selection, text lookup, the merge join and the corpus projection.

Plan shape: posts are deduplicated (one shuffle on ``(file_name, tweet_id)``),
flagged and filtered in one projection, then left-joined to the text records
on the id (both sides hashed on the id, or a broadcast chosen by AQE from the
measured size at run time).  Nothing is broadcast on a guess, as both inputs
grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocorpus.functions import locations as L
from geocorpus.functions.text import clean_text
from geocorpus.operators.dedup import dedup_keep_first
from geocorpus.operators.locations import filter_country_posts, refine
from geocorpus.schemas import MENTIONS, author_flag


def selected_posts(posts: DataFrame, country: str = "in") -> DataFrame:
    """Deduplicated posts that mention ``country``; dedup comes first, as a later
    duplicate that mentions the country must not resurrect a post.

    A row that doesn't mention it can only rule out later ones, so just its keys are moved for that.
    """
    keys = ("file_name", "tweet_id", "seq")
    told = F.array_contains(F.col(MENTIONS).getField("country_code"), F.lit(country))
    slim = posts.select(*[F.col(c) if c in keys else F.when(told, F.col(c)).alias(c) for c in posts.columns])
    return filter_country_posts(dedup_keep_first(slim), country)


def hydrate_ids(posts: DataFrame, texts: DataFrame, country: str = "in") -> DataFrame:
    """Text records whose id was selected in any batch; repeated records stay repeated.

    A left semi join never multiplies text rows, so an id selected in two
    batches still yields its records once.
    """
    ids = selected_posts(posts, country).where(F.col("tweet_id").isNotNull()).select(F.col("tweet_id").alias("__sel_id"))
    return texts.join(ids, texts["id"] == ids["__sel_id"], "left_semi")


def _suffix_clashes(post_side: DataFrame, text_side: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Give column names present on both sides ``_x`` (posts) and ``_y`` (texts)."""
    clash = [c for c in text_side.columns if c in post_side.columns and c != key]
    return (post_side.withColumnsRenamed({c: f"{c}_x" for c in clash}),
            text_side.withColumnsRenamed({c: f"{c}_y" for c in clash}))


def merge_content(refined_selected: DataFrame, texts: DataFrame, batch_keyed: bool = False, part: str | None = None) -> DataFrame:
    """Left-join selected posts to every text record with the same id.

    Every post survives (a post without a record gets one row of nulls) and
    repeated records multiply rows.  With ``batch_keyed`` the text side carries
    ``file_name`` too (lookups stored per batch) and the join is on both keys,
    so an id looked up in two batches does not fan out.  ``part`` names a column by which
    both sides have been divided; it is not returned.
    """
    keys = [*(["file_name"] if batch_keyed else []), *([part] if part else []), "tweet_id"]
    text_side = texts.withColumnRenamed("id", "tweet_id")
    keyed = text_side.select(*[F.col(k).alias(f"__key_{k}") for k in keys],
                             *[c for c in text_side.columns if c not in keys])
    post_side, keyed = _suffix_clashes(refined_selected, keyed, "")
    joined = post_side.join(keyed, [post_side[k] == keyed[f"__key_{k}"] for k in keys], "left")
    text_cols = [c for c in keyed.columns if not c.startswith("__key_")]
    return joined.select(*[post_side[c] for c in post_side.columns if c != part], *[keyed[c] for c in text_cols])


def merged_table(posts: DataFrame, texts: DataFrame, country: str = "in", label: str = "india") -> DataFrame:
    """The wide merged table: refined selected posts with their raw text records."""
    return merge_content(refine(selected_posts(posts, country), country, label), texts)


def joined_text(posts: DataFrame, texts: DataFrame, country: str = "in", label: str = "india") -> DataFrame:
    """The narrow join behind the corpus and its counts.

    Columns: ``file_name``, ``tweet_id``, author flag, raw ``full_text``.
    Only the columns the corpus needs are read and shuffled.
    """
    sel = selected_posts(posts, country).select(
        "file_name", "tweet_id", L.author_in_country(country).alias(author_flag(label)))
    txt = texts.select(F.col("id").alias("__text_id"), "full_text")
    j = sel.join(txt, sel["tweet_id"] == txt["__text_id"], "left")
    return j.select("file_name", "tweet_id", "full_text", author_flag(label))


def text_facts(texts: DataFrame) -> DataFrame:
    """Per text id: records, records with text, records with null text, records that clean to non-empty."""
    kept = F.coalesce(clean_text("full_text") != F.lit(""), F.lit(False))
    return texts.select("id", "full_text").groupBy(F.col("id").alias("__fact_id")).agg(
        F.count(F.lit(1)).alias("__n_records"),
        F.count("full_text").alias("__n_with_text"),
        F.count_if(F.col("full_text").isNull()).alias("__n_null_text"),
        F.count_if(kept).alias("__n_kept"))


def with_text_facts(posts: DataFrame, texts: DataFrame) -> DataFrame:
    """Posts with the joined-row counts they produce: a post without any record
    counts as one joined row with null text.  Only texts of these posts are cleaned."""
    wanted = posts.select(F.col("tweet_id").alias("id")).where("id is not null").distinct()
    facts = text_facts(texts.select("id", "full_text").join(wanted, "id", "left_semi"))
    j = posts.join(facts, posts["tweet_id"] == facts["__fact_id"], "left")
    matched = F.col("__fact_id").isNotNull()
    return j.select(
        *[posts[c] for c in posts.columns],
        F.when(matched, F.col("__n_with_text")).otherwise(F.lit(0)).alias("with_text_rows"),
        F.when(matched, F.col("__n_null_text")).otherwise(F.lit(1)).alias("without_text_rows"),
        F.when(matched, F.col("__n_kept")).otherwise(F.lit(0)).alias("corpus_rows"))


def corpus_by_author_country(posts: DataFrame, texts: DataFrame, country: str = "in") -> DataFrame:
    """Corpus rows per batch and country code of the author, as stored; null is a group of its own."""
    code = F.col("user_location.country_code").alias("author_country_code")
    selected = selected_posts(posts, country).select("file_name", "tweet_id", code)
    counts = with_text_facts(selected, texts).groupBy("file_name", "author_country_code").agg(F.sum("corpus_rows").alias("corpus_rows"))
    return counts.where("corpus_rows > 0")


def project_corpus(merged: DataFrame, label: str = "india") -> DataFrame:
    """The corpus columns of merged rows, text still raw; no row dropped."""
    return merged.select("file_name", "tweet_id", "full_text", author_flag(label))


def keep_nonempty(text: Column, name: str) -> Column:
    """A generator column: one copy of ``text`` if it is non-null and non-empty, else none.

    Used with ``select`` in place of a filter on the cleaned text: Catalyst
    would push such a filter below the projection that cleans the text and so
    run the whole regex chain twice.  Exploding a one-element array that was
    filtered in place evaluates the chain once.
    """
    return F.explode(F.filter(F.array(text), lambda s: s != F.lit(""))).alias(name)


def drop_empty_text(rows: DataFrame, text_col: str = "full_text", cleaned: Column | None = None) -> DataFrame:
    """Drop rows whose text (or ``cleaned``, if given) is null or empty.

    ``''`` counts as missing; a single space does not.  Other columns keep
    their order.
    """
    value = cleaned if cleaned is not None else F.col(text_col)
    cols = [keep_nonempty(value, text_col) if c == text_col else F.col(c) for c in rows.columns]
    return rows.select(*cols)


def clean_corpus(rows: DataFrame, label: str = "india") -> DataFrame:
    """Corpus rows from raw-text rows: clean the text once, drop null and empty results."""
    return drop_empty_text(project_corpus(rows, label), cleaned=clean_text("full_text"))


def regional_corpus(posts: DataFrame, texts: DataFrame, country: str = "in", label: str = "india") -> DataFrame:
    """The cleaned corpus: one row per kept post text per batch."""
    return clean_corpus(joined_text(posts, texts, country, label), label)
