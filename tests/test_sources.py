"""Sources: raw JSON lines with bad lines, zip archives, manifests, typed merged rows."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

import pytest

from geocorpus.sources import archives as AR
from geocorpus.sources import jsonl as J
from geocorpus.sources import manifest as M
from geocorpus.sources import merged_csv as MC

# Made-up raw lines for the test, one per kind of good and bad line.
LINES = [
    '{"tweet_id": 1253221805720601864, "created_at": "Thu Apr 23 07:18:56 +0000 2020", "user_location": {}, '
    '"geo": {}, "place": {}, "tweet_locations": [{"country_code": "in", "city": "Pune"}, null]}',
    '  \ufeff{"tweet_id": "1234423900121598977", "user_location": {"country_code": "pk", "x": 1}}\r',
    "",
    "   ",
    '{"tweet_id": 1.25e18}',
    '{"tweet_id": "n/a"}',
    '{"tweet_id": "99999999999999999999"}',
    '{"created_at": "Thu Apr 23 07:18:56 +0000 2020"}',
    '{"tweet_id": 12, "geo": {',
    "[1, 2]",
]


def test_parse_and_quarantine(spark):
    rows = [("u", "u.json", i, line) for i, line in enumerate(LINES)] + [("u", "notes/u.txt", 0, "# note")]
    lines = spark.createDataFrame(rows, "file_name string, member string, line_no bigint, line string")
    posts = J.scan_jsonl(lines).orderBy("seq").collect()
    assert [r.tweet_id for r in posts] == [1253221805720601864, 1234423900121598977]
    assert posts[0].created_at is not None and posts[1].created_at is None
    assert posts[0].tweet_locations[1] is None and posts[0].tweet_locations[0].city == "Pune"
    assert posts[1].user_location.country_code == "pk" and posts[1].geo is None
    bad = {r.line_no: r.reason for r in J.quarantine_bad_lines(lines).collect()}
    assert bad == {2: "empty", 3: "empty", 4: "bad_id", 5: "bad_id", 6: "bad_id", 7: "bad_id",
                   8: "malformed", 9: "malformed"}
    # Every data line is either a post or quarantined.
    assert len(posts) + len(bad) == len(LINES)


def test_zip_archive_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text = "first\r\nsecond\n\nfourth"
    with zipfile.ZipFile(os.path.join(folder, "batch_1.zip"), "w") as z:
        z.writestr("batch_1.json", text)
        z.writestr("notes/readme.txt", "not a post\n")
    lines = AR.read_archive_lines(spark, folder)
    got = sorted((r.file_name, r.member, r.line_no, r.line) for r in lines.collect())
    assert got == [("batch_1", "batch_1.json", 0, "first\r"), ("batch_1", "batch_1.json", 1, "second"),
                   ("batch_1", "batch_1.json", 2, ""), ("batch_1", "batch_1.json", 3, "fourth"),
                   ("batch_1", "notes/readme.txt", 0, "not a post")]
    listing = spark.createDataFrame([("batch_1", "batch_1.json")], "file_name string, member_name string")
    data = AR.scan_zipped_jsonl(lines, listing).orderBy("seq").collect()
    assert [r.line for r in data] == ["first\r", "second", "", "fourth"]


def test_jsonl_files_keep_line_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "day_1.json"), "w") as f:
        f.write("\n".join(f'{{"tweet_id": {i}}}' for i in range(1000)) + "\n")
    lines = J.read_jsonl(spark, [folder + "/day_1.json"])
    ordered = [int(r.line.split(":")[1].strip(" }")) for r in lines.orderBy("line_no").collect()]
    assert ordered == list(range(1000))
    assert lines.select("file_name").distinct().first()[0] == "day_1"


def test_date_range(spark):
    listing = spark.createDataFrame([("en_geo_2020-02-29", "u", 1)], "file_name string, url string, archive_bytes bigint")
    days = M.scan_date_range(spark, listing, "2020-02-28", "2020-03-01").orderBy("batch_date").collect()
    assert [r.file_name for r in days] == ["en_geo_2020-02-28", "en_geo_2020-02-29", "en_geo_2020-03-01"]
    assert [r.has_archive for r in days] == [False, True, False]
    assert M.scan_date_range(spark, listing, "2020-03-01", "2020-02-28").count() == 0
    extra = M.scan_extra_batch(spark, listing, "2020-02-28", "2020-02-28", True, "update_x")
    assert sorted(r.file_name for r in extra.collect()) == ["en_geo_2020-02-28", "update_x"]


def test_merged_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up merged rows for the test, with quotes, backslashes and newlines in the text.
    rows = [("en_geo_2020-02-01", "1223438156024512512", "{'country_code': 'us'}", "[]", "us", "['in']", "0", "1",
             'He said "hi"\\n\nnext line', "2020-02-01 02:49:21+00:00", "Sat Feb 01 02:49:21 +0000 2020", "en"),
            ("en_geo_2020-02-01", "2", "", "", "", "", "1", "1", "", "", "", ""),
            ("en_geo_2020-02-01", "3", "", "", "", "", "1", "1", "NA", "", "", "")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in MC.MERGED_TEXT_COLUMNS))
    df.write.options(**MC.CSV_WRITE_OPTIONS).csv(folder + "/m", mode="overwrite")
    columns = {"tweet_id": "bigint", "full_text": "string", "created_at_x": "timestamp", "is_user_india_based": "int"}
    back = MC.read_merged_csv(spark, folder + "/m", columns).orderBy("tweet_id").collect()
    assert back[0].tweet_id == 2 and back[0].full_text is None
    assert back[1].full_text == "NA"
    assert back[2].tweet_id == 1223438156024512512 and back[2].full_text == 'He said "hi"\\n\nnext line'
    assert back[2].created_at_x is not None and back[2].is_user_india_based == 0


def test_merged_csv_columns_are_found_by_name(spark, tmp_path):
    """Files made up here, as other tools write them: named for their batch, columns in any order."""
    (tmp_path / "day 1.csv").write_text('\ufeff,lang,is_user_india_based,full_text,tweet_id,full_text\n0,en,1,"a ""b"", \\\nNA",1223438156024512512,x\n1,,0,NA,2,\n', encoding="utf-8")
    (tmp_path / "file_name=day+2").mkdir()
    (tmp_path / "file_name=day+2" / "part-0.csv").write_text("tweet_id,full_text,is_user_india_based\n3,,1\n")
    (tmp_path / "file_name=day+2" / "part-1.csv").write_text("")
    columns = {"tweet_id": "bigint", "full_text": "string", "is_user_india_based": "int"}
    rows = sorted(tuple(r) for r in MC.read_merged_csv(spark, str(tmp_path), columns).collect())
    assert rows == [("day 1", 2, "NA", 0), ("day 1", 1223438156024512512, 'a "b", \\\nNA', 1), ("day+2", 3, None, 1)]
    (tmp_path / "day 3.csv").write_text("tweet_id,text\n3,a\n")
    with pytest.raises(ValueError, match="full_text, is_user_india_based"):
        MC.read_merged_csv(spark, str(tmp_path), columns)


def test_lines_that_are_not_one_object_with_an_integer_id(spark):
    """Lines damaged on purpose for this test, with what becomes of them."""
    lines = {'{"tweet_id": 5}': 5, '{"tweet_id": "5"}': 5, '{"tweet_id": -5, "geo": []}': -5, '﻿ {"tweet_id": 7, "x": 1}\r': 7,
             '{"tweet_id": 5} {"tweet_id": 6}': "malformed", '{"tweet_id": 5}, {"tweet_id": 6}': "malformed", '{"tweet_id": 5} end': "malformed",
             "{'tweet_id': 5}": "malformed", '{"tweet_id": NaN}': "malformed", "[5]": "malformed", '{"tweet_id": 5': "malformed", " ": "empty",
             '{"tweet_id": "5\\n"}': "bad_id", '{"tweet_id": 5.0}': "bad_id", '{"tweet_id": null}': "bad_id", '{"tweet_id": 99999999999999999999}': "bad_id", "{}": "bad_id"}
    rows = J.parse_lines(spark.createDataFrame([(line,) for line in lines], "line string")).collect()
    assert {r.line: r.reason or r.tweet_id for r in rows} == lines
    assert all(r.geo is None for r in rows)
