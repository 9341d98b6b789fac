"""Read stored merged rows back with explicit types.

A merged table stored as CSV comes back as text: ids as digit strings, flags
as '0'/'1', nested values as literals, and empty cells for missing text.  These
functions give those rows their types again without inferring anything.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGED_TEXT_COLUMNS = (
    "file_name", "tweet_id", "user_location_raw", "tweet_locations_raw", "user_location_country_code",
    "tweet_locations_country_code", "is_user_india_based", "is_tweet_locations_inc_india", "full_text",
    "created_at_x", "created_at_y", "lang",
)

# Post time as a stored merged table writes it: 'yyyy-MM-dd HH:MM:SS+00:00'.
STORED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"

# CSV options that keep text exact: quotes doubled, newlines inside quoted
# cells, no trimming.  An empty text is written as "", a missing value as nothing;
# the null marker for reading is a value that no cell holds, so that both come back.
CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "nullValue": "\u0000", "emptyValue": "", "mode": "FAILFAST"}
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "quoteAll": "false",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _empty_to_null(c: str) -> F.Column:
    return F.nullif(F.col(c), F.lit(""))


def _as_int(c: str) -> F.Column:
    return F.expr(f"try_cast(nullif({c}, '') AS INT)")


def type_merged_rows(text_rows: DataFrame) -> DataFrame:
    """Typed merged rows from all-text cells; row count and order unchanged."""
    return text_rows.select(
        "file_name",
        F.expr("try_cast(nullif(tweet_id, '') AS BIGINT)").alias("tweet_id"),
        "user_location_raw", "tweet_locations_raw",
        _empty_to_null("user_location_country_code").alias("user_location_country_code"),
        "tweet_locations_country_code",
        _as_int("is_user_india_based").alias("is_user_india_based"),
        _as_int("is_tweet_locations_inc_india").alias("is_tweet_locations_inc_india"),
        _empty_to_null("full_text").alias("full_text"),
        F.try_to_timestamp(_empty_to_null("created_at_x"), F.lit(STORED_TIME_FORMAT)).alias("created_at_x"),
        _empty_to_null("created_at_y").alias("created_at_y"),
        _empty_to_null("lang").alias("lang"))


def _headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files under ``path`` by their header line; only that line of each is read."""
    jvm = spark.sparkContext._jvm
    root, conf = jvm.org.apache.hadoop.fs.Path(path), spark.sparkContext._jsc.hadoopConfiguration()
    system, codecs = root.getFileSystem(conf), jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    files, found = system.listFiles(root, True), {}
    while files.hasNext():
        file = files.next()
        if file.getLen() and not file.getPath().getName().startswith(("_", ".")):
            stream, codec = system.open(file.getPath()), codecs.getCodec(file.getPath())
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
            found.setdefault(reader.readLine().removeprefix("\ufeff"), []).append(file.getPath().toString())
            reader.close()
    return found


def read_merged_csv(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Rows of merged CSV files, one or more for each batch: ``file_name`` and the named ``columns`` with their types.

    Columns are found by the names in each file's header, in whatever order they stand there; others are
    ignored.  A file without one of them raises ``ValueError``.  An empty cell is null; any other text is kept
    exactly.  The batch is that of the folder ``file_name=<batch>`` or else the name of the file.
    """
    # File paths are given as URLs, in which the folder's own escapes are escaped again.
    address = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    folder = F.url_decode(F.replace(F.url_decode(F.regexp_extract(address, "file_name=([^/]+)/", 1)), F.lit("+"), F.lit("%2B")))
    batch = F.coalesce(F.nullif(folder, F.lit("")), F.url_decode(F.regexp_extract(address, r"([^/]+?)(?:\.csv)?(?:\.gz)?$", 1)))
    rows = spark.createDataFrame([], ", ".join(["file_name string", *(f"`{name}` {kind}" for name, kind in columns.items())]))
    for header, files in _headers(spark, path).items():
        names = next(csv.reader([header]))
        if missing := [name for name in columns if name not in names]:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        # Unnamed and repeated columns get names of their own; the first of a name counts.
        schema = T.StructType([T.StructField(name if name and name not in names[:k] else f"_column_{k}", T.StringType()) for k, name in enumerate(names)])
        cells = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(files)
        typed = [F.nullif(F.col(f"`{name}`"), F.lit("")).try_cast(kind).alias(name) for name, kind in columns.items()]
        rows = rows.unionByName(cells.select(batch.alias("file_name"), *typed))
    return rows
