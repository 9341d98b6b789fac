"""Check scanned posts against the rules the corpus job relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocorpus.schemas import SINGLE_LOCATIONS

# A well-formed country code: exactly two lower-case ASCII letters.
COUNTRY_CODE_PATTERN = r"\A[a-z]{2}\z"


def _bad_code(code: F.Column) -> F.Column:
    return code.isNotNull() & ~code.rlike(COUNTRY_CODE_PATTERN)


def violations(posts: DataFrame) -> DataFrame:
    """One row per (post row, broken rule): ``file_name``, ``seq``, ``tweet_id``, ``rule``.

    Rules: ``null_id``; ``null_user_location`` (struct null);
    ``null_tweet_locations`` (list null or holding a null element);
    ``bad_country_code`` (a non-null code anywhere that is not two lower-case
    ASCII letters).  A per-row projection and explode: no shuffle.
    """
    single_bad = [F.coalesce(_bad_code(F.col(c).getField("country_code")), F.lit(False)) for c in SINGLE_LOCATIONS]
    list_bad = F.coalesce(F.exists("tweet_locations", lambda e: _bad_code(e.getField("country_code"))), F.lit(False))
    list_null = F.col("tweet_locations").isNull() | F.coalesce(
        F.exists("tweet_locations", lambda e: e.isNull()), F.lit(False))
    rules = F.array(
        F.when(F.col("tweet_id").isNull(), F.lit("null_id")),
        F.when(F.col("user_location").isNull(), F.lit("null_user_location")),
        F.when(list_null, F.lit("null_tweet_locations")),
        F.when(single_bad[0] | single_bad[1] | single_bad[2] | list_bad, F.lit("bad_country_code")))
    broken = F.filter(rules, lambda r: r.isNotNull())
    return posts.select("file_name", "seq", "tweet_id", F.explode(broken).alias("rule"))
