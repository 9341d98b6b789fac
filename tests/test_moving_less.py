"""Steps that are repeated or carry wide rows move and compute no more than they must."""

from __future__ import annotations

import zipfile

from geocorpus.operators.corpus import selected_posts
from geocorpus.operators.learning import labelled_texts
from geocorpus.operators.locations import refine
from geocorpus.operators.replies import passed_on
from geocorpus.plans import catalog, job
from geocorpus.schemas import POSTS, TEXTS
from geocorpus.sinks import batches
from geocorpus.sinks.batches import by_batch, stored_batches, write_csv
from geocorpus.sources.merged_csv import read_merged_csv
from geocorpus.streaming import posts_stream


def test_rows_of_stored_batches_are_exported_where_they_lie(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "file_name string, n int")
    by_batch(rows).write.partitionBy("file_name").parquet(f"{tmp_path}/rows")
    write_csv(spark.read.parquet(f"{tmp_path}/rows"), f"{tmp_path}/csv", grouped=True)
    assert set(stored_batches(spark, f"{tmp_path}/csv")) == {"a", "b"}
    assert sorted(tuple(r) for r in spark.read.option("header", True).csv(f"{tmp_path}/csv").collect()) == [("1", "a"), ("2", "b"), ("3", "a")]


def test_scores_are_passed_on_without_broadcasts(spark):
    scores = spark.createDataFrame([(1, 1.0), (2, 1.0)], "user_id bigint, score double")
    shares = spark.createDataFrame([(1, 2, 0.5), (2, 1, 0.25), (1, 3, 0.25)], "user_id bigint, to_user bigint, share double")
    received = passed_on(scores, shares)
    assert {r.user_id: r.score for r in received.collect()} == {1: 0.25, 2: 0.5, 3: 0.25}
    assert "Broadcast" not in received._jdf.queryExecution().executedPlan().toString()


def test_texts_are_cleaned_once_for_learning(spark):
    texts = spark.createDataFrame([(1, "Hello :)")], "id bigint, full_text string")
    plan = labelled_texts(spark.createDataFrame([], POSTS), texts)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_replace" in line and "lambda" not in line]


def test_lines_of_a_micro_batch_are_parsed_once(spark, tmp_path, monkeypatch):
    calls, parse = [], posts_stream.J.parse_lines
    monkeypatch.setattr(posts_stream.J, "parse_lines", lambda lines: calls.append(1) or parse(lines))
    # Lines made up for this test, one of them broken.
    lines = spark.createDataFrame([("u", "u.json", 0, '{"tweet_id": 5}'), ("u", "u.json", 1, "{")], posts_stream.LINES_SCHEMA)
    posts_stream.place_update_handler(str(tmp_path))(lines, 0)
    assert len(calls) == 1
    assert [r.tweet_id for r in spark.read.parquet(f"{tmp_path}/place_updates").collect()] == [5]
    assert [r.reason for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == ["malformed"]


def test_compressed_csv_exports_are_read_back(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, 'x "y",\nz'), ("b", 2, None)], "file_name string, tweet_id bigint, full_text string")
    write_csv(rows, f"{tmp_path}/csv", compression="gzip")
    assert list(tmp_path.glob("csv/file_name=a/*.csv.gz"))
    back = read_merged_csv(spark, f"{tmp_path}/csv", {"tweet_id": "bigint", "full_text": "string"})
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1, 'x "y",\nz'), ("b", 2, None)]


def test_only_keys_of_posts_about_other_countries_are_moved(spark):
    place = {"in": [("in", None, None, None)], "us": [("us", None, None, None)]}
    rows = [("a", seq, tweet_id, None, 7, None, None, None, None, place[code]) for seq, tweet_id, code in ((0, 1, "us"), (1, 1, "in"), (2, 2, "in"), (3, 2, "us"))]
    selected = selected_posts(spark.createDataFrame(rows, POSTS))
    assert [(r.seq, r.tweet_id, r.user_id) for r in selected.collect()] == [(2, 2, 7)]
    plan = selected._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("CASE WHEN array_contains")


def test_tasks_that_write_read_small_splits(spark, tmp_path, monkeypatch):
    key, seen, group = "spark.sql.files.maxPartitionBytes", [], batches.by_batch
    before = spark.conf.get(key)
    monkeypatch.setattr(batches, "by_batch", lambda rows: seen.append(spark.conf.get(key)) or group(rows))
    rows = spark.createDataFrame([("a", 1)], "file_name string, n int")
    batches.write_parquet(rows, f"{tmp_path}/rows")
    write_csv(rows, f"{tmp_path}/csv")
    assert seen == ["16m", "16m"] and spark.conf.get(key) == before


def test_rows_are_sorted_before_columns_are_derived(spark):
    posts = spark.createDataFrame([("a", 0, 1, None, 7, None, None, None, None, None)], POSTS)
    plan = refine(by_batch(posts))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("user_location_city") < plan.index("Sort [file_name")


def test_merged_rows_are_written_where_they_were_joined(spark, tmp_path, monkeypatch):
    plans, write = {}, batches.write_parquet
    monkeypatch.setattr(batches, "PART_ROWS", 2)

    def noted(rows, path, grouped=False):
        plans[path.rsplit("/", 1)[1]] = rows._jdf.queryExecution().executedPlan().toString()
        write(rows, path, grouped)

    monkeypatch.setattr(batches, "write_parquet", noted)
    place = [("in", None, None, None)]
    posts = [(name, seq, tweet_id, None, 7, None, None, None, None, place)
             for name, seq, tweet_id in (("a", 0, 1), ("a", 1, 2), ("a", 2, 3), ("a", 3, None), ("b", 0, 1))]
    texts = [(i, None, text, "en", 7, None, None, None, None) for i, text in ((1, "x"), (1, "y"), (3, "z"), (9, "w"))]
    runner = job.CorpusJob(spark, str(tmp_path))
    runner.run(spark.createDataFrame([("a",), ("b",)], "file_name string"), spark.createDataFrame(posts, POSTS), spark.createDataFrame(texts, TEXTS))
    merged = runner.merged_rows(["a", "b"]).select("file_name", "tweet_id", "full_text").collect()
    assert sorted(map(str, map(tuple, merged))) == sorted(map(str, [
        ("a", 1, "x"), ("a", 1, "y"), ("a", 2, None), ("a", 3, "z"), ("a", None, None), ("b", 1, "x"), ("b", 1, "y")]))
    assert plans["merged"].index("Join") < plans["merged"].index("Exchange") and "ENSURE_REQUIREMENTS" not in plans["merged"]


def test_lines_are_parsed_apart_from_the_task_that_reads_their_archive(spark, tmp_path, monkeypatch):
    plans, parse = [], job.J.parse_lines
    monkeypatch.setattr(job.J, "parse_lines", lambda lines: plans.append(lines._jdf.queryExecution().optimizedPlan().toString()) or parse(lines))
    (tmp_path / "zip").mkdir()
    with zipfile.ZipFile(tmp_path / "zip" / "a.zip", "w") as archive:  # one post made up for this test
        archive.writestr("a.json", '{"tweet_id": 5, "tweet_locations": [{"country_code": "in"}]}\n')
    listed = spark.createDataFrame([("a", "a.json")], "file_name string, member_name string")
    texts = spark.createDataFrame([(5, None, "Hello", "en", 7, None, None, None, None)], TEXTS)
    corpus = catalog.corpus_of_archives(spark, f"{tmp_path}/zip", listed, texts, f"{tmp_path}/job")
    assert [(r.tweet_id, r.full_text) for r in corpus.collect()] == [(5, "hello")]
    assert len(plans) == 1 and "MapInArrow" not in plans[0]
