"""Reports over two days of made-up posts, with results worked out by hand."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pytest

from geocorpus.operators import corrections as CR
from geocorpus.operators import corpus as C
from geocorpus.operators import updates as U
from geocorpus.plans import catalog
from geocorpus.schemas import POSTS, TEXTS

D1, D2, D3 = (f"en_geo_2020-02-0{day}" for day in (1, 2, 3))


def place(code, state=None, city=None):
    return (code, state, None, city)


def row(file, seq, tweet_id, created, user, author, mentions):
    return (file, seq, tweet_id, created, user, None, author and place(author), None, None, mentions)


# Made-up posts and texts for the test.  Post 2 is repeated with other places; post 4 names a state without a code.
POST_ROWS = [
    row(D1, 0, 1, datetime(2020, 2, 1, 10), 1, "in", [place("in", "Kerala", "Kochi")]),
    row(D1, 1, 2, datetime(2020, 1, 31, 22), 1, "us", [place("us", None, "Boston")]),
    row(D1, 2, 2, datetime(2020, 1, 31, 22), 1, "us", [place("in", "Kerala", "Kochi")]),
    row(D1, 3, 3, datetime(2020, 2, 2, 1), 2, None, [place("in", None, " Pune ")]),
    row(D2, 0, 1, datetime(2020, 2, 2, 5), 1, "in", [place("in", "Kerala", " KOCHI"), place(None, "Kerala")]),
    row(D2, 1, 4, None, 2, "us", [place(None, "Kerala", "Kochi")]),
]
TEXT_ROWS = [(1, "x", "Stay #HOME! #kerala", "en", 1, "a", 0, 0, None), (3, "x", "#Home soon", "en", 2, "b", 5, 0, None),
             (3, "x", "#Home soon", "en", 2, "b", 7, 0, None), (4, "x", "Hello.", "en", 2, "b", 0, 0, None)]
BATCHES = [(D1, date(2020, 2, 1)), (D2, date(2020, 2, 2)), (D3, date(2020, 2, 3))]

REPORTS = {
    "duplicate_profile": {(D1, 4, 3, 1, 1, 1), (D2, 2, 2, 0, 0, 0), (D3, 0, 0, 0, 0, 0)},
    "content_id_conflicts": {(3, 2, 2, True, 7)},
    "late_posts_by_file": {(D1, 3, 1, 1, 2.0), (D2, 2, 0, 0, None), (D3, 0, 0, 0, None)},
    "daily_india_share": {(date(2020, 2, 1), D1, 3, 2, 2 / 3, 2 / 3), (date(2020, 2, 2), D2, 2, 1, 0.5, 0.6), (date(2020, 2, 3), D3, 0, 0, None, 0.6)},
    "top_mentioned_cities": {(1, "kochi", 2), (2, "pune", 1)},
    "top_hashtags": {(1, "#home", 4), (2, "#kerala", 2)},
    "author_home_country": {(1, "in", 3, 2 / 3), (2, "us", 1, 1.0)},
    "text_length_by_file": {(D1, 3, 4, 4, 4.0, 13.0), (D2, 1, 4, 4, 4.0, 19.0)},
    "all_country_summary": {(D1, "in", 2, 3, 0, 3, 1), (D1, "us", 1, 0, 1, 0, 0), (D2, "in", 1, 1, 0, 1, 1)},
    "infer_missing_country": {(D2, 0, 1, "Kerala", None, "in", "state", 1.0), (D2, 1, 0, "Kerala", "Kochi", "in", "state_city", 1.0)},
    "profile_merged": {("rows", "all", 4), ("is_tweet_locations_inc_india", "0", 0), ("is_tweet_locations_inc_india", "1", 4),
                       ("is_user_india_based", "0", 2), ("is_user_india_based", "1", 2), ("null_full_text", "all", 0)},
}


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(POST_ROWS, POSTS).write.parquet(f"{folder}/geo_posts.parquet")
    spark.createDataFrame(TEXT_ROWS, TEXTS).write.parquet(f"{folder}/tweet_texts.parquet")
    spark.createDataFrame(BATCHES, "file_name string, batch_date date").write.parquet(f"{folder}/batch_files.parquet")
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_report(spark, tables, name):
    rows = [tuple(r) for r in getattr(catalog, name)(spark, tables).collect()]
    assert len(rows) == len(REPORTS[name]) and set(rows) == REPORTS[name]


def test_daily_terms(spark, tables):
    found = {(r.file_name, r.term) for r in catalog.daily_top_terms(spark, tables).collect()}
    assert found == {(D1, "soon"), (D1, "stay"), (D2, "stay")}


def test_merged_rows_have_both_sides_columns(spark, tables):
    merged = catalog.sink_merged(spark, tables)
    assert {"created_at_x", "created_at_y", "user_id_x", "user_id_y", "user_location_raw", "place_city",
            "tweet_locations_city"} <= set(merged.columns)
    first = merged.where(f"file_name = '{D2}'").first()
    assert (first.tweet_locations_city, first.user_location_country_code, first.full_text) == ([" KOCHI", None], "in", "Stay #HOME! #kerala")


def updates(spark):
    """Made-up update lines: post 1 moves away, twice; post 4 turns out to be about India; post 9 is new."""
    rows = [row("u", 0, 1, None, None, "in", [place("in")]), row("u", 1, 1, None, None, None, [place("us")]),
            row("u", 2, 4, None, None, "in", [place("in")]), row("u", 3, 9, None, None, "in", None), row("u", 4, None, None, None, "in", [place("in")])]
    return spark.createDataFrame(rows, POSTS)


def test_updates_keep_add_and_remove_corpus_rows(spark):
    posts, texts = spark.createDataFrame(POST_ROWS, POSTS), spark.createDataFrame(TEXT_ROWS, TEXTS)
    found = sorted(tuple(r) for r in CR.corpus_changes(posts, updates(spark), texts).collect())
    assert found == [(D1, 1, "stay", 0, "removed"), (D1, 3, "soon", 0, "kept"), (D1, 3, "soon", 0, "kept"),
                     (D2, 1, "stay", 0, "removed"), (D2, 4, "hello", 1, "added")]


def test_current_locations_after_updates(spark):
    current = {r.tweet_id: r for r in U.apply_place_updates(spark.createDataFrame(POST_ROWS, POSTS), updates(spark)).collect()}
    assert {k: r.source for k, r in current.items()} == {1: "update", 2: "batch", 3: "batch", 4: "update", 9: "update"}
    assert current[1].user_location is None and current[1].tweet_locations[0].country_code == "us"
    assert current[1].created_at == datetime(2020, 2, 1, 10) and current[2].tweet_locations[0].city == "Boston"


def test_posts_that_name_a_state_without_a_code(spark):
    posts, texts = spark.createDataFrame(POST_ROWS, POSTS), spark.createDataFrame(TEXT_ROWS, TEXTS)
    assert [tuple(r) for r in CR.uncoded_corpus(posts, texts).collect()] == [(D2, 4, "hello", 0, "Kerala")]
    assert {r.tweet_id for r in C.regional_corpus(posts, texts).collect()} == {1, 3}
