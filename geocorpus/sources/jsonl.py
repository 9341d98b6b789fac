"""Parse raw JSON Lines of a batch into typed posts, setting bad lines aside.

Every line is parsed once, strictly, into a variant; types are read from it
with a fixed schema, never inferred.  All of it runs on the executors over raw
line rows.  A line is a post if, after edge white space and a leading
byte-order mark are removed, it is exactly one JSON object whose ``tweet_id``
is an integer (bare, or quoted digits) that fits in 64 bits.  Every other line
gets a reason instead: ``empty``, ``malformed`` or ``bad_id``.  A location of
another type than an object counts as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocorpus.functions.text import WS
from geocorpus.schemas import LOC, LOC_LIST
from geocorpus.sinks.batches import exists

# Post time as written in the raw files: 'Www Mmm dd HH:MM:SS +0000 yyyy'.  The
# weekday is dropped before parsing (Spark parses no weekday names).
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def parse_created_at(c) -> F.Column:
    """UTC timestamp of a raw post time; null if it does not parse."""
    return F.try_to_timestamp(F.substring(c, F.lit(5), F.length(c)), F.lit(CREATED_AT_FORMAT))


def _strip_line(c: str) -> F.Column:
    return F.regexp_replace(F.col(c), rf"^[{WS}\x{{FEFF}}]+|[{WS}]+\z", "")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed post columns and a ``reason`` (null for good posts) to raw line rows."""
    # Inside brackets, anything after the first object makes the line invalid or a second element.
    parsed = lines.withColumn("__body", _strip_line(line_col)).withColumn(
        "__v", F.try_parse_json(F.concat(F.lit("["), "__body", F.lit("]"))))

    def part(path: str, kind: str) -> F.Column:
        return F.try_variant_get("__v", f"$[0]{path}", kind)

    one_object = F.schema_of_variant(part("", "variant")).startswith("OBJECT") & F.try_variant_get("__v", "$[1]", "variant").isNull()
    id_type, id_text = F.schema_of_variant(part(".tweet_id", "variant")), part(".tweet_id", "string")
    whole = (id_type == "BIGINT") | ((id_type == "STRING") & id_text.rlike(r"\A[0-9]+\z"))
    tweet_id = F.when(whole, id_text.try_cast("bigint"))
    reason = (F.when(F.col("__body") == F.lit(""), F.lit("empty"))
              .when(~F.coalesce(one_object, F.lit(False)), F.lit("malformed"))
              .when(tweet_id.isNull(), F.lit("bad_id")))
    return parsed.select(
        *lines.columns,
        tweet_id.alias("tweet_id"),
        parse_created_at(part(".created_at", "string")).alias("created_at"),
        *[part(f".{name}", LOC.simpleString()).alias(name) for name in ("user_location", "geo", "place")],
        part(".tweet_locations", LOC_LIST.simpleString()).alias("tweet_locations"),
        reason.alias("reason"))


def data_lines(post_lines: DataFrame) -> DataFrame:
    """Lines of each batch's data member ``<file_name>.json``; notes and other members are skipped."""
    return post_lines.where(F.col("member") == F.concat(F.col("file_name"), F.lit(".json")))


def scan_jsonl(post_lines: DataFrame) -> DataFrame:
    """Typed post rows of the data member lines; repeats kept, bad lines left out."""
    return good_lines(parse_lines(data_lines(post_lines)))


def good_lines(parsed: DataFrame) -> DataFrame:
    """The posts among parsed lines."""
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", F.col("line_no").alias("seq"), "tweet_id", "created_at",
        "user_location", "geo", "place", "tweet_locations")


def quarantine_bad_lines(post_lines: DataFrame) -> DataFrame:
    """Every data line that cannot become a post, unchanged, with its reason."""
    return bad_lines(parse_lines(data_lines(post_lines)))


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Those of parsed lines that are not posts, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "member", "line_no", "line", "reason")


def as_posts(scanned: DataFrame) -> DataFrame:
    """Scanned rows in the full post layout (author and location source unknown)."""
    return scanned.select(
        "file_name", "seq", "tweet_id", "created_at", F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("string").alias("geo_source"), "user_location", "geo", "place", "tweet_locations")


def read_jsonl(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read JSON Lines files as raw line rows (``file_name``, ``member``, ``line_no``, ``line``).

    The text reader splits big files across tasks.  ``line_no`` orders the
    lines of one file without being dense: it is the byte offset of the split plus
    the row's position inside its task, so no task ever has to see a whole
    file.  The text reader splits on ``\n``, so a trailing ``\r`` stays
    part of the line.  Files that do not exist count as empty.
    """
    paths = [path for path in paths if exists(spark, path)]
    if not paths:
        return spark.createDataFrame([], "file_name string, member string, line_no bigint, line string")
    raw = spark.read.option("lineSep", "\n").text(paths)
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    line_no = F.col("_metadata.file_block_start") + row_in_task
    member = F.col("_metadata.file_name")
    return raw.select(F.regexp_replace(member, r"\.json$", "").alias("file_name"), member.alias("member"),
                      line_no.alias("line_no"), F.col("value").alias("line"))
