"""Allow and block rules for page addresses, by host and start of path.

A rule lists a canonical address such as ``example.com/de/``.  It fits its host
and all subdomains, if the page's path starts with the rule's; the longest rule
wins.  The listed addresses go into a blocked Bloom filter of fixed size: each
falls into one block of 256 bits and sets a few bits there.  Pages' addresses
are cut back to the host depths and path lengths that rules have; what the filter lets
through is joined exactly with the list, which removes its false positives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 14
WORDS_PER_BLOCK = 4


def host_of(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_bits(address: Column) -> dict[str, Column]:
    """The filter block of an address and the bits it sets in each of the block's words (two in all four)."""
    place = F.xxhash64(F.lit(7), address)
    word = [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftrightunsigned(place, 14 + 6 * k), F.lit(64)).cast("int"))
            for k in range(WORDS_PER_BLOCK)]
    return {"_block": F.pmod(place, F.lit(BLOCKS)).cast("int"), **{f"_w{k}": w for k, w in enumerate(word)}}


def bloom_filter(rules: DataFrame) -> DataFrame:
    """The filter as one row per block with listed addresses: at most ``BLOCKS`` rows of four words."""
    return (rules.withColumns(filter_bits(F.col("rule"))).groupBy("_block")
            .agg(*[F.bit_or(f"_w{k}").alias(f"_f{k}") for k in range(WORDS_PER_BLOCK)]))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the winning ``rule`` (null if none fits) and its ``verdict`` to every page.

    ``rules`` has ``rule`` (host and path start, like ``example.com/de/``) and
    ``verdict``.  Pages that no rule fits get ``otherwise``.  Every distinct
    address is judged once, so a hot address costs no more than a rare one.
    Null urls and urls without ``://`` have an empty host and path and fit no
    rule.  Of equal rules, the alphabetically first verdict holds.  Page columns
    named like the added ones are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    rules = (rules.where(F.col("rule").contains("/")).groupBy("rule").agg(F.min("verdict").alias("verdict")))
    shape = rules.select(F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
                         (F.length("rule") - F.instr("rule", "/") + 1).alias("chars"))
    # Host depths (at most 127 in a valid name) and path lengths that rules have: what addresses are cut back to.
    shapes = shape.agg(F.sort_array(F.collect_set(F.struct("labels", "chars"))).alias("shapes")).first().shapes
    addresses = pages.select(host_of(url_col).alias("host"), path_of(url_col).alias("path")).distinct()
    cuts = F.array(*[F.when((F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= chars),
                            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)))
                     for labels, chars in shapes]) if shapes else F.array().cast("array<string>")
    bits = bloom_filter(rules)
    hit = reduce(lambda a, b: a & b, [F.col(f"_w{k}").bitwiseAND(F.col(f"_f{k}")) == F.col(f"_w{k}") for k in range(WORDS_PER_BLOCK)])
    possible = (addresses.select("host", "path", F.explode(F.array_compact(cuts)).alias("rule"))
                .withColumns(filter_bits(F.col("rule"))).join(F.broadcast(bits), "_block").where(hit).select("host", "path", "rule"))
    won = (possible.join(rules, "rule").groupBy("host", "path")
           .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("won"))
           .select(F.col("host").alias("__rule_host"), F.col("path").alias("__rule_path"), "won.rule", "won.verdict"))
    located = pages.drop(*added).withColumns({"host": host_of(url_col), "path": path_of(url_col)})
    return (located.join(won, (F.col("host") == F.col("__rule_host")) & (F.col("path") == F.col("__rule_path")), "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
            .select(*[c for c in pages.columns if c.lower() not in added], *added))
