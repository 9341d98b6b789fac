"""Text cleaning on hand-made cases, including odd white space and scripts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geocorpus.functions import text as X

# Made-up post texts for the test; the handles and links are invented.
CASES = [
    (None, None),
    ("", ""),
    ("Stay HOME, stay safe!", "stay home stay safe"),
    ("COVID-19: 1,234.5 cases", "covid 19 1 234 5 cases"),
    ("a=b*c;d?", "a b c d"),
    ('It\'s "50%" (ok) a/b_c &amp; d', 'it\'s "50%" (ok) a/b_c &amp d'),
    ("a\xa0b\t\nc\x1fd", "a b c d"),
    ("...!!!", ""),
    ("NULL", "null"),
    ("NA", "na"),
    ("RT @who: Wash hands https://lnk.example/Ab1 #covid19", "wash hands"),
    ("@a #b https://t.example/x", ""),
    ("Masks \U0001F637 work :) ok :-D", "masks work ok"),
    ("ART RT FAV rt", "art rt"),
    ("Café भारत #भारत", "café भारत"),
    ("mail a@b.com", "mail a com"),
    ("WWW.Example.org/x and HTTP://A.B", "and"),
    ("x y　z​w", "x y z​w"),
    ("  RT: RT  FAV hi", "hi"),
]


@pytest.mark.parametrize("raw,expected", CASES)
def test_clean_text(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(X.clean_text("t")).first()[0] == expected


def test_clean_laws(spark, medium):
    """No edge or double spaces, no white space but U+0020, none of the nine marks."""
    texts = spark.read.parquet(f"{medium}/tweet_texts.parquet")
    c = texts.select(X.clean_text("full_text").alias("c")).where(F.col("c").isNotNull())
    bad = c.where(F.col("c").startswith(" ") | F.col("c").endswith(" ") | F.col("c").contains("  ")
                  | F.col("c").rlike(rf"[{X.WS}&&[^ ]]") | F.col("c").rlike(r"[.,!?:;=*\-]"))
    assert bad.count() == 0


def test_steps_keep_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",)], "t string")
    for name, fn in X.STEPS.items():
        assert [r[0] for r in df.select(fn("t")).collect()] == [None, ""], name


def test_punctuation_keeps_length(spark):
    df = spark.createDataFrame([("COVID-19: a.b,c!d?e;f=g*h",)], "t string")
    out = df.select(X.punctuation_to_space("t")).first()[0]
    assert out == "COVID 19  a b c d e f g h" and len(out) == len("COVID-19: a.b,c!d?e;f=g*h")


@pytest.mark.parametrize("raw,expected", [
    ("RT @x: hi #tag https://l.example/1 \U0001F637 :)", " $RESERVED$ $MENTION$: hi $HASHTAG$ $URL$ $EMOJI$  $SMILEY$ "),
    ("Start FAV: RT end", "Start $RESERVED$  $RESERVED$ end"), ("ART www.a.b, (ok) $5 a@b", "ART $URL$ (ok) $5 a$MENTION$"),
    ("#भारत\n\u2764\uFE0F ;-D", "$HASHTAG$\n$EMOJI$$EMOJI$  $SMILEY$ "), ("nothing here", "nothing here")])
def test_tokenize_marks_entities(spark, raw, expected):
    assert spark.createDataFrame([(raw,)], "t string").select(X.tokenize_entities("t")).first()[0] == expected


@pytest.mark.parametrize("raw,expected", [
    ("  MiXed  Case ", "mixed  case"), ("\u3000\tÉÀ भारत ΣΑΣ\x85\n", "éà भारत σας"), ("\u200bX\u200b", "\u200bx\u200b"), (" \xa0 ", ""), ("A\nB", "a\nb")])
def test_lower_trim(spark, raw, expected):
    assert spark.createDataFrame([(raw,)], "t string").select(X.lower_trim("t")).first()[0] == expected


def test_whitespace_set():
    assert len(X.WS_CHARS) == 29 and "​" not in X.WS_CHARS and "　" in X.WS_CHARS
