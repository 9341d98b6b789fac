"""What is written or looked up again, given the log of earlier runs, against plain Python."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict

import pytest

from geocorpus.operators import summary as S
from geocorpus.plans import catalog
from geocorpus.sinks import batches as K
from geocorpus.sources import jsonl as J
from tests.conftest import rows_of_spark


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def unfinished(spark, folder: str, stage: str) -> set[str]:
    """Daily batches for which no run finished ``stage``."""
    done = {r.file_name for r in spark.read.parquet(f"{folder}/stage_runs.parquet").collect() if (r.stage, r.status) == (stage, "ok") and r.finished_at}
    return {r.file_name for r in spark.read.parquet(f"{folder}/batch_files.parquet").collect() if r.file_name.startswith("en_geo_")} - done


def test_corpus_is_written_for_uncleaned_batches_only(spark, folder):
    todo = unfinished(spark, folder, "clean")
    wanted = {row: n for row, n in rows_of_spark(catalog.corpus_rows(spark, folder)).items() if row[0] in todo}
    assert wanted and rows_of_spark(catalog.sink_cleaned(spark, folder)) == wanted


def test_summary_rows_are_appended_once(spark, folder):
    todo = unfinished(spark, folder, "summary")
    wanted = {row: n for row, n in rows_of_spark(catalog.batch_summary(spark, folder)).items() if row[0] in todo}
    assert len(wanted) == len(todo) and rows_of_spark(catalog.sink_summary(spark, folder)) == wanted


def test_a_second_append_adds_only_new_batches(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/summary"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "file_name string, posts bigint")
    assert K.append_summary(rows, path).count() == 2
    assert K.append_summary(rows, path).count() == 0
    assert K.append_summary(rows.union(spark.createDataFrame([("c", 3)], rows.schema)), path).count() == 1
    assert sorted(tuple(r) for r in K.read_summary(spark, path, rows.schema).collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_only_unfinished_lookups_run_again(spark, folder):
    todo, first = unfinished(spark, folder, "hydrate"), {}
    for r in spark.read.parquet(f"{folder}/geo_posts.parquet").collect():
        key = r.file_name, r.tweet_id
        if r.file_name in todo and (key not in first or r.seq < first[key].seq):
            first[key] = r
    wanted = {key for key, r in first.items() if key[1] is not None and any(e is not None and e.country_code == "in" for e in r.tweet_locations or [])}
    found = [tuple(r) for r in catalog.reuse_hydrated(spark, folder).collect()]
    assert wanted and Counter(found) == Counter(wanted)


def test_daily_and_update_summaries_in_one_table(spark, folder):
    rows = {r.file_name: r for r in catalog.union_summaries(spark, folder).collect()}
    daily = rows_of_spark(catalog.batch_summary(spark, folder))
    updates, india = set(), defaultdict(bool)
    for r in J.as_posts(J.scan_jsonl(spark.read.parquet(f"{folder}/post_lines.parquet"))).orderBy("seq").collect():
        if r.tweet_id not in updates:
            updates.add(r.tweet_id)
            india[r.tweet_id] = any(e is not None and e.country_code == "in" for e in r.tweet_locations or [])
    update = rows.pop("geo_place_update_11_6_2020")
    assert {tuple(r) for r in rows.values()} == set(daily)
    names = S.summary_names("india")
    assert (update[names[0]], update[names[1]], update[names[2]]) == (len(updates), sum(india.values()), len(updates) - sum(india.values()))
