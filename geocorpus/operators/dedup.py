"""Keep the first row per post id within each batch file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_keep_first(posts: DataFrame, keys: tuple[str, ...] = ("file_name", "tweet_id"),
                     order: str = "seq") -> DataFrame:
    """Keep, per ``keys``, only the row with the smallest ``order`` value.

    Null ids of one batch form one group, as window partitions treat nulls as
    equal.  ``row_number() == 1`` over a window lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so each map task sends at most one
    row per key: a hot key (say, all null ids of a huge batch) costs no more
    shuffle than any other.  ``dropDuplicates`` is not used because it keeps an
    arbitrary row rather than the first.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    rn = "__first_rank"
    return posts.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
