"""Location column expressions: struct fields, parallel arrays and country flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geocorpus.schemas import LOCATION_FIELDS


def location_field(struct_col: str, field: str) -> Column:
    """One part of a location struct; a null struct gives null."""
    return F.col(struct_col).getField(field)


def mentioned_field(list_col: str, field: str) -> Column:
    """One part of every element of a location list, same length and order.

    A null element gives a null entry and a null list gives null.
    """
    return F.col(list_col).getField(field)


def author_in_country(country: str = "in", col: str = "user_location") -> Column:
    """1 if the location's country code equals ``country`` exactly, else 0; never null."""
    return F.coalesce(F.col(col).getField("country_code") == F.lit(country), F.lit(False)).cast("int")


def mentions_country(country: str = "in", col: str = "tweet_locations") -> Column:
    """1 if some listed location has country code exactly ``country``, else 0.

    ``array_contains`` is null when the list holds a null and no match, so the
    result is coalesced to 0 (null lists, null elements and null codes never
    match).
    """
    codes = F.col(col).getField("country_code")
    return F.coalesce(F.array_contains(codes, F.lit(country)), F.lit(False)).cast("int")


def normalise_name(c: Column) -> Column:
    """Place-name key: edge white space trimmed, inner runs one space, lower-cased."""
    from geocorpus.functions.text import collapse_whitespace, trim_whitespace

    return F.lower(trim_whitespace(collapse_whitespace(c)))
