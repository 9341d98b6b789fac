"""The corpus job on a hand-made case: selection rules, counts, reruns and resumes."""

from __future__ import annotations

import json
import tempfile
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from geocorpus.operators import corpus as C
from geocorpus.operators import summary as S
from geocorpus.plans import catalog
from geocorpus.plans.job import CorpusJob
from geocorpus.schemas import POSTS, TEXTS
from geocorpus.sinks import batches as K
from tests.conftest import rows_of_spark


def loc(code):
    return None if code == "NULLSTRUCT" else (code, None, None, None)


def post(file, seq, tid, author, mentions):
    return (file, seq, tid, datetime(2020, 2, 1), 1, None, loc(author), None, None,
            None if mentions is None else [None if m == "NULLELEM" else loc(m) for m in mentions])


# Made-up posts and texts for the test.
POST_ROWS = [
    post("A", 0, 1, "in", ["us", "in"]),
    post("A", 1, 2, "in", []),
    post("A", 2, 3, "us", ["us", None]),
    post("A", 3, 3, "us", ["in"]),
    post("A", 4, 4, None, ["in"]),
    post("A", 5, 5, "in", ["in"]),
    post("A", 6, 6, "in", ["in"]),
    post("A", 7, 7, "in", ["IN"]),
    post("B", 0, 1, "in", ["in"]),
    post("C", 0, 8, "us", ["us"]),
    post("D", 0, None, "in", None),
    post("D", 1, None, "in", ["in"]),
    post("D", 2, 9, "NULLSTRUCT", ["NULLELEM", "in"]),
]
TEXT_ROWS = [(1, "x", "Stay HOME!", "en", 1, "a", 0, 0, None), (2, "x", "x", "en", 1, "a", 0, 0, None),
             (3, "x", "x", "en", 1, "a", 0, 0, None), (4, "x", "Hi.", "en", 1, "a", 0, 0, None),
             (6, "x", "...", "en", 1, "a", 0, 0, None), (7, "x", "x", "en", 1, "a", 0, 0, None),
             (8, "x", "x", "en", 1, "a", 0, 0, None), (9, "x", "nine", "en", 1, "a", 0, 0, None),
             (9, "x", "Nine!", "en", 1, "a", 0, 0, None)]

EXPECTED_SUMMARY = {
    "A": (7, 4, 3, 3, 1, 1, 1),
    "B": (1, 1, 0, 1, 0, 1, 0),
    "C": (1, 0, 1, 0, 0, 0, 0),
    "D": (2, 1, 1, 2, 0, 0, 2),
}
EXPECTED_CORPUS = sorted([("A", 1, "stay home", 1), ("A", 4, "hi", 0), ("B", 1, "stay home", 1),
                          ("D", 9, "nine", 0), ("D", 9, "nine", 0)])


@pytest.fixture()
def tables(spark):
    posts = spark.createDataFrame(POST_ROWS, POSTS)
    texts = spark.createDataFrame(TEXT_ROWS, TEXTS)
    manifest = spark.createDataFrame([(n,) for n in "ABCDE"], "file_name string")
    return posts, texts, manifest


def _summary_dict(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_batch_summary_plan(tables):
    posts, texts, manifest = tables
    got = _summary_dict(S.batch_summary(manifest, posts, texts))
    assert got == {**EXPECTED_SUMMARY, "E": (0,) * 7}


def test_null_for_zero(tables):
    posts, texts, manifest = tables
    got = _summary_dict(S.batch_summary(manifest, posts, texts, null_for_zero=True))
    assert got["B"] == (1, 1, None, 1, None, 1, None)


def test_corpus_plan(tables):
    posts, texts, _ = tables
    got = sorted(tuple(r) for r in C.regional_corpus(posts, texts).collect())
    assert got == EXPECTED_CORPUS


def test_job_run_rerun_and_resume(spark, tables):
    posts, texts, manifest = tables
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = CorpusJob(spark, root)
    done = job.run(manifest, posts, texts)
    assert done == list("ABCDE")
    corpus = [tuple(r) for r in job.corpus().collect()]
    assert sorted(corpus) == EXPECTED_CORPUS
    assert _summary_dict(job.summary()) == {**EXPECTED_SUMMARY, "E": (0,) * 7}
    # A second run finds every batch done and writes nothing.
    assert job.run(manifest, posts, texts) == []
    assert job.summary().count() == 5 and job.corpus().count() == len(corpus)
    # A batch whose merge finished but whose clean did not resumes from the stored merged rows.
    fresh = CorpusJob(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    log = spark.createDataFrame([("A", "merge", "ok", datetime(2020, 5, 1)), ("B", "merge", "failed", None)],
                                "file_name string, stage string, status string, finished_at timestamp")
    stored = spark.createDataFrame([("A", 1, "Stay HOME!", 1), ("A", 99, "Resumed text", 0)],
                                   "file_name string, tweet_id bigint, full_text string, is_user_india_based int")
    assert fresh.plan(manifest, log)["resume"] == ["A"]
    fresh.run(manifest, posts, texts, stage_log=log, stored_merged=stored)
    resumed = {tuple(r) for r in fresh.corpus(["A"]).collect()}
    assert resumed == {("A", 1, "stay home", 1), ("A", 99, "resumed text", 0)}


def test_dedup_is_first_by_seq(spark, tables):
    posts, _, _ = tables
    from geocorpus.operators.dedup import dedup_keep_first

    kept = dedup_keep_first(posts)
    assert kept.count() == posts.select("file_name", "tweet_id").distinct().count()
    row3 = kept.where((F.col("file_name") == "A") & (F.col("tweet_id") == 3)).first()
    assert row3["seq"] == 2


def test_a_run_that_selects_nothing_is_finished_with_zeros(spark, small):
    """A country that no post mentions, and a day without posts."""
    summary = catalog.date_range_run(spark, small, start="2020-03-15", end="2020-03-15").collect()
    assert len(summary) == 1 and not any(summary[0][1:])
    assert catalog.regional_corpus(spark, small, country="zz").count() == 0
    assert catalog.sink_id_list(spark, small, country="zz").count() == 0


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_restart_does_not_repeat_a_finished_lookup(spark, tables):
    posts, texts, manifest = tables
    job = CorpusJob(spark, new_folder())
    job.select_stage(posts, list("ABCDE"))
    job.lookup_stage(texts, list("ABCDE"))
    # No text is left to look up, and no post to select, when the job is started again.
    assert job.run(manifest, posts.limit(0), texts.limit(0)) == list("ABCDE")
    assert sorted(tuple(r) for r in job.corpus().collect()) == EXPECTED_CORPUS
    assert _summary_dict(job.summary()) == {**EXPECTED_SUMMARY, "E": (0,) * 7}


def test_lookups_of_earlier_runs_are_used_for_their_own_batches_only(spark, tables):
    posts, texts, manifest = tables
    log = spark.createDataFrame([("A", "hydrate", "ok", datetime(2020, 5, 1)), ("B", "hydrate", "failed", datetime(2020, 5, 1))],
                                "file_name string, stage string, status string, finished_at timestamp")
    # Made-up stored text records.
    lookups = spark.createDataFrame([("A", 1, "Stored", "en"), ("A", 1, "Stored", "en"), ("A", 8, "not selected", "en"), ("B", 1, "partial", "en")],
                                    "file_name string, id bigint, full_text string, lang string")
    job = CorpusJob(spark, new_folder())
    job.run(manifest, posts, texts, stage_log=log, stored_lookups=lookups)
    assert sorted(tuple(r) for r in job.corpus().collect()) == sorted(
        [("A", 1, "stored", 1)] * 2 + [r for r in EXPECTED_CORPUS if r[0] != "A"])


def test_exports_are_written_once(spark, tables):
    posts, texts, _ = tables
    root = new_folder()
    first = C.selected_posts(posts).select("file_name", "seq", "tweet_id")
    for name, write in (("ids", K.write_id_list), ("csv", K.write_csv)):
        write(first.where("file_name != 'B'"), f"{root}/{name}")
        write(first.withColumn("tweet_id", F.lit(77).cast("bigint")), f"{root}/{name}")
        rows = spark.read.option("header", name == "csv").csv(f"{root}/{name}")
        assert {r.file_name for r in rows.where("'77' in (%s)" % ", ".join(c for c in rows.columns if c != "file_name")).collect()} == {"B"}


def test_csv_export_tells_empty_text_from_none(spark):
    path = new_folder() + "/csv"
    rows = spark.createDataFrame([("A", 1, ""), ("A", 2, None), ("A", 3, 'two\n"lines"'), ("A", 4, " ")], "file_name string, id int, text string")
    K.write_csv(rows, path)
    back = spark.read.schema("id int, text string, file_name string").options(**K.CSV_READ_OPTIONS).csv(path)
    assert {(r.id, r.text) for r in back.collect()} == {(1, ""), (2, None), (3, 'two\n"lines"'), (4, " ")}


def test_whole_batches_are_replaced(spark):
    path = new_folder() + "/corpus"
    K.write_parquet(spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "file_name string, id int"), path)
    for _ in range(2):
        K.replace_batches(spark, path, spark.createDataFrame([("A", 9), ("A", 9), ("D", 4)], "file_name string, id int"), ["A", "B", "D"])
        assert sorted((r.file_name, r.id) for r in spark.read.parquet(path).collect()) == [("A", 9), ("A", 9), ("C", 3), ("D", 4)]


def test_job_from_zip_archives(spark, tables):
    """Made-up archives: bad lines, a note that looks like a post, an unlisted archive, a listed batch without one."""
    _, texts, _ = tables
    root = new_folder()
    india = {"tweet_locations": [{"country_code": "in"}], "user_location": {"country_code": "in"}}
    a = [json.dumps({"tweet_id": 1, **india}), "{broken", json.dumps({"tweet_id": "9", **india}), json.dumps({"tweet_id": 1}), ""]
    for name, lines in (("A", a), ("B", [json.dumps({"tweet_id": 4, "tweet_locations": []})]), ("Z", a)):
        with zipfile.ZipFile(f"{root}/{name}.zip", "w") as archive:
            archive.writestr(f"{name}.json", "\n".join(lines) + "\n")
            archive.writestr(f"notes/{name}.json", json.dumps({"tweet_id": 7, **india}))
    listed = spark.createDataFrame([(n, f"{n}.json") for n in "ABC"], "file_name string, member_name string")
    for _ in range(2):
        corpus = catalog.corpus_of_archives(spark, root, listed, texts, f"{root}/job")
        assert sorted(tuple(r) for r in corpus.collect()) == [("A", 1, "stay home", 1), ("A", 9, "nine", 1), ("A", 9, "nine", 1)]
        assert _summary_dict(CorpusJob(spark, f"{root}/job").summary()) == {"A": (2, 2, 0, 3, 0, 3, 0), "B": (1, 0, 1, 0, 0, 0, 0), "C": (0,) * 7}
    bad = spark.read.parquet(f"{root}/job/quarantine")
    assert {(r.file_name, r.line_no, r.reason) for r in bad.collect()} == {("A", 1, "malformed"), ("A", 4, "empty")}


def test_corpus_from_merged_csv_files_alone(spark, small):
    assert rows_of_spark(catalog.resume_from_csv(spark, small)) == rows_of_spark(catalog.corpus_rows(spark, small))
