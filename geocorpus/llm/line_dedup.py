"""Removal of boilerplate lines, recognised by how many sites they appear on.

For every distinct line a HyperLogLog sketch of its sites is merged by
aggregation, so a line on millions of pages moves one small sketch per task.
Lines whose estimate is too close to the threshold to call are counted exactly.
Everything is decided from hashes and places of lines; texts are moved once, to have lines taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocorpus.llm.batches import stored
from geocorpus.llm.hot_keys import join_by_key

MIN_SITES = 5
SKETCH_LOG2 = 8
DOUBT = 0.3  # relative; over four standard errors of a sketch with 2**8 registers


def lines_of(text: Column) -> Column:
    """The lines of a text, in order; none for null."""
    return F.split(text, "\n", -1)


def line_key(line: Column) -> Column:
    """64-bit hash of a line without white space at its ends."""
    return F.xxhash64(F.trim(line, F.lit(" \t\r\x0b\x0c")))


def page_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """One row per line that isn't blank: hashes of its ``page``, ``site`` and ``line``, its ``place`` on the page and its share of the text."""
    site = F.coalesce(F.concat(F.lit("="), F.col(site_col)), F.lit(""))
    lines = F.transform(lines_of(F.col(text_col)), lambda line: F.struct(line_key(line).alias("line"), (F.length(line) / F.greatest(F.length(text_col), F.lit(1))).cast("float").alias("share")))
    return (docs.select(F.xxhash64(id_col, text_col).alias("page"), F.xxhash64(site).alias("site"), F.posexplode(lines).alias("place", "found"))
            .select("page", "site", "place", "found.*").where(F.col("line") != line_key(F.lit(""))))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The lines (``line``, and ``uses``, how often it occurs) that appear on at least ``min_sites`` distinct sites."""
    estimates = stored(lines.groupBy("line").agg(F.count(F.lit(1)).alias("uses"), F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG2)).alias("sites"))
                       .where(F.col("sites") >= min_sites * (1 - DOUBT)), "line-spread")
    near = estimates.where(F.col("sites") <= min_sites * (1 + DOUBT)).select("line", "uses")
    counted = (join_by_key(lines.select("line", "site"), near, ["line"]).distinct().groupBy("line").agg(F.count(F.lit(1)).alias("sites"))
               .where(F.col("sites") >= min_sites).select("line"))
    return stored(estimates.where(F.col("sites") > min_sites * (1 + DOUBT)).select("line", "uses").unionAll(near.join(counted, "line")), "spread-lines")


def remove_lines(docs: DataFrame, lines: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take ``lines`` (``page`` and ``place``) out of the texts; adds ``n_lines`` and ``n_removed``."""
    places = stored(lines.groupBy("page").agg(F.sort_array(F.collect_set("place")).alias("__line_places")), "line-places")
    # What stays is cut out between the places that go, in time linear in the text.
    ends = F.concat(F.array(F.lit(-1)), F.col("__line_places"), F.array(F.col("n_lines")))
    kept = F.transform(F.array(F.struct(lines_of(F.col(text_col)).alias("lines"), ends.alias("ends"))), lambda page: F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(page["ends"]) - 2), lambda k: F.slice(page["lines"], page["ends"][k] + 2, page["ends"][k + 1] - page["ends"][k] - 1))))[0]
    columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    return (docs.select(*columns).withColumn("__line_page", F.xxhash64(id_col, text_col))
            .join(places.withColumnRenamed("page", "__line_page").hint("merge"), "__line_page", "left")
            .withColumn("n_lines", F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines_of(F.col(text_col)))))
            .withColumn("n_removed", F.coalesce(F.size("__line_places"), F.lit(0)))
            .withColumn(text_col, F.when(F.col("n_removed") > 0, F.array_join(kept, "\n")).otherwise(F.col(text_col)))
            .select(*columns, "n_lines", "n_removed"))


def dedup_lines(docs: DataFrame, min_sites: int = MIN_SITES, keep_copied_pages: bool = False) -> DataFrame:
    """Remove from every text the lines that appear on at least ``min_sites`` sources; adds ``n_lines`` and ``n_removed``.

    A line is compared without white space at its ends; blank lines stay.  Null texts stay null, with no lines;
    a text of nothing but such lines becomes empty.  A null source is a site of its own, and rows without or with
    repeated ids are treated like any other.

    A page that many sites copy consists of such lines, and all its copies would vanish.  With
    ``keep_copied_pages``, for use before copies are reduced to one, only sites count
    that have the line on a page of which spread lines make up less than half: there it is an addition
    to other text.  Lines found only on copies of a page thus stay, on however many sites.
    """
    lines = stored(page_lines(docs), "page-lines")
    found = join_by_key(lines, spread_lines(lines, min_sites), ["line"])
    if keep_copied_pages:
        found = stored(found, "spread-places")
        copied = found.groupBy("page").agg(F.sum("share").alias("share")).where("share >= 0.5").select("page")
        found = join_by_key(found, spread_lines(stored(found.join(copied, "page", "left_anti"), "added-lines"), min_sites), ["line"])
    return remove_lines(docs, found)
