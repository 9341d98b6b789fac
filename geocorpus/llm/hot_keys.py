"""Joins that move few rows: one that no key can overload, however many of the rows share it, and a filter to run before others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000  # a key is hot if it has at least one in so many rows, so no more keys than this can be hot
MARKS = 1 << 26  # bits of the filter, whatever the number of keys


def join_by_key(rows: DataFrame, keyed: DataFrame, keys: list[str], how: str = "inner", small: Column | None = None, total: int | None = None) -> DataFrame:
    """Join ``rows`` with the one row that ``keyed`` has for each key; ``how`` is inner or left.

    ``keyed`` also has ``uses``, the number of rows with the key.  Hot keys are
    broadcast, ``HOT_SHARE`` of them at most, so their rows stay where they are; only the
    other rows are shuffled.  ``small`` says which rows of ``keyed`` may be broadcast if they
    hold values of any length, ``total`` how many rows there are, if that is known.  Both tables are read
    twice and should be stored ones.
    """
    if total is None:
        total = keyed.agg(F.sum("uses")).first()[0] or 0
    hot = (F.col("uses") * HOT_SHARE >= total) & (F.lit(True) if small is None else small)
    often, seldom = F.broadcast(keyed.where(hot).drop("uses")), keyed.where(~hot).drop("uses")
    return rows.join(often, keys).unionByName(rows.join(often.select(*keys), keys, "left_anti").join(seldom, keys, how))


def likely_in(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keyed``, and few others, without moving any.

    Keys set bits of a map of 8 MB at most, which is broadcast.  The more keys there are, the more other rows pass; a join
    afterwards leaves them out.
    """
    mark = F.pmod(F.xxhash64(key), F.lit(MARKS)) + 1
    maps = keyed.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(mark).alias("__bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("__map"))
    place = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("__map", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("__bucket", F.bitmap_bucket_number(mark)).join(F.broadcast(maps), "__bucket")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns)
