"""Location projections and the country filter over post tables.

All of these are narrow, per-row projections: no shuffle, fused into one
whole-stage-codegen span with the scan, and only the struct fields that a later
step reads are fetched from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocorpus.functions import locations as L
from geocorpus.schemas import LOCATION_FIELDS, MENTIONS, NESTED_LOCATIONS, SINGLE_LOCATIONS, author_flag, mention_flag


def flatten_location(df: DataFrame, col: str = "user_location") -> DataFrame:
    """Append ``<col>_country_code``, ``_state``, ``_county``, ``_city`` from one struct."""
    return df.withColumns({f"{col}_{f}": L.location_field(col, f) for f in LOCATION_FIELDS})


def flatten_all_locations(df: DataFrame, cols: tuple[str, ...] = SINGLE_LOCATIONS) -> DataFrame:
    """Flatten the author, exact and place locations: twelve columns in one projection."""
    return df.withColumns({f"{c}_{f}": L.location_field(c, f) for c in cols for f in LOCATION_FIELDS})


def mentioned_location_arrays(df: DataFrame, col: str = MENTIONS) -> DataFrame:
    """Four parallel arrays ``<col>_<field>`` over the mentioned locations."""
    return df.withColumns({f"{col}_{f}": L.mentioned_field(col, f) for f in LOCATION_FIELDS})


def flag_author_country(df: DataFrame, country: str = "in", label: str = "india") -> DataFrame:
    """Add the 0/1 flag: the author's location is in ``country``."""
    return df.withColumn(author_flag(label), L.author_in_country(country))


def flag_mentions_country(df: DataFrame, country: str = "in", label: str = "india") -> DataFrame:
    """Add the 0/1 flag: some mentioned location is in ``country``."""
    return df.withColumn(mention_flag(label), L.mentions_country(country))


def rename_raw_columns(df: DataFrame, cols: tuple[str, ...] = NESTED_LOCATIONS) -> DataFrame:
    """Rename the nested location columns with a ``_raw`` suffix."""
    return df.withColumnsRenamed({c: f"{c}_raw" for c in cols})


def filter_country_posts(df: DataFrame, country: str = "in", col: str = MENTIONS) -> DataFrame:
    """Keep the posts whose mentioned locations include ``country``.

    Written on the list itself (not on a derived flag column) so the predicate
    is the same whether or not the flag was added first.
    """
    codes = F.col(col).getField("country_code")
    return df.where(F.coalesce(F.array_contains(codes, F.lit(country)), F.lit(False)))


def refine(df: DataFrame, country: str = "in", label: str = "india") -> DataFrame:
    """Flattened fields, parallel arrays and both flags, with the nested columns renamed.

    The order of the appended columns is: twelve flattened fields, four
    arrays, the author flag, the mention flag.
    """
    out = mentioned_location_arrays(flatten_all_locations(df))
    out = out.withColumns({
        author_flag(label): L.author_in_country(country),
        mention_flag(label): L.mentions_country(country),
    })
    return rename_raw_columns(out)
