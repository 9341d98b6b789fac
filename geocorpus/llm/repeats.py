"""Stretches of a text that repeat themselves: the same words over and over, four times or more.

A run has a period: words that many places apart are identical.  Periods are
searched octave by octave.  For each octave a document is cut into overlapping tiles, one around
every boundary; boundaries are as far apart as the octave's shortest period.  A run covers
several boundaries, and at each of them its next words recur one period later, so only
tiles where that happens are sent out.  Tasks solve tiles on their own: Z-functions
to both sides of the boundary give how far each period holds.  These fragments are
gathered by document and period and stitched to whole runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geocorpus.llm.batches import in_batches, stored, text_bytes

TIMES = 4  # repeats that make a run
LEAST = 6  # words
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Octave(NamedTuple):
    """Periods from ``low`` to below ``high``, the ``step`` between boundaries and the ``window`` of words compared at each."""

    low: int
    high: int
    step: int
    window: int


def octaves(words: int) -> Iterator[Octave]:
    """The octaves whose periods fit into a text often enough to make a run; the first has periods 1 to 3."""
    if words >= LEAST:
        yield Octave(1, 4, 2, 2)
    low = 4
    while TIMES * low <= words:
        yield Octave(low, 2 * low, low, min(low, 8))
        low *= 2


def boundaries(numbers: np.ndarray) -> Iterator[tuple[Octave, np.ndarray]]:
    """Per octave, the boundaries whose next words occur again one of its periods later.

    Windows of words are compared by 64-bit sums, which are equal for equal words; a chance
    match only sends out a tile in vain.
    """
    sums = {1: numbers.astype(np.uint64)}
    for octave in octaves(len(numbers)):
        while max(sums) < octave.window:
            size, last = 2 * max(sums), sums[max(sums)]
            sums[size] = last[:-(size // 2)] * np.uint64(0x9E3779B97F4A7C15) + last[size // 2:]
        windows = sums[octave.window]
        if octave.low == 1:
            found = np.zeros(len(windows), bool)
            for period in range(octave.low, octave.high):
                found[:len(windows) - period] |= windows[period:] == windows[:-period]
            yield octave, np.flatnonzero(found[::octave.step]) * octave.step
        else:
            later = windows[octave.step:]
            rows = -(-len(later) // octave.step)
            later = np.concatenate([later, np.full(rows * octave.step - len(later), len(numbers), np.uint64)]).reshape(rows, -1)
            yield octave, np.flatnonzero((later == windows[:rows * octave.step:octave.step, None]).any(axis=1)) * octave.step


def z_function(words: list) -> list[int]:
    """For every place, how many words from there on equal the list's beginning."""
    size, left, right = len(words), 0, 0
    matches = [size] + [0] * (size - 1)
    for at in range(1, size):
        length = min(right - at, matches[at - left]) if at < right else 0
        while at + length < size and words[length] == words[at + length]:
            length += 1
        matches[at] = length
        if at + length > right:
            left, right = at, at + length
    return matches


@lru_cache(maxsize=100_000)
def shorter_periods(period: int) -> tuple[int, ...]:
    """The largest proper divisors, one for each prime factor."""
    found, rest, prime = [], period, 2
    while prime * prime <= rest:
        if rest % prime == 0:
            found.append(period // prime)
            while rest % prime == 0:
                rest //= prime
        prime += 1
    return (*found, period // rest) if rest > 1 else tuple(found)


def solve_tile(octave: Octave, boundary: int, words: list) -> Iterator[tuple[int, int, int]]:
    """Periods that hold around a boundary: the period, and the first and last place plus one whose word recurs one period later."""
    left = min(octave.step, boundary)
    after = z_function(words[left:])
    reach = words[:left + octave.high - 1]
    before = z_function([*words[:left][::-1], None, *reach[::-1]]) if left else []
    for period in range(octave.low, min(octave.high, len(words) - left)):
        back = min(before[len(reach) + 1 - period], octave.step) if left else 0
        ahead = min(after[period], octave.step + octave.window)
        if back + ahead >= octave.step + octave.window and all(after[d] < period - d for d in shorter_periods(period)):
            yield period, boundary - back, boundary + ahead


def _numbered(text: bytes) -> np.ndarray:
    """The words of a text as numbers, equal for equal words."""
    words, numbers = text.split(), defaultdict(count().__next__)
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles to solve and, once for each document that has any, its id and text."""
    schema = pa.schema([("key", pa.binary()), ("low", pa.int32()), ("boundary", pa.int64()), ("words", pa.binary()), ("text", pa.binary()), ("id", pa.string())])

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
                numbers, key = _numbered(text), None
                for octave, found in boundaries(numbers):
                    for at in found.tolist():
                        if key is None:
                            key = xxhash.xxh3_128_digest(f"{name}\n".encode() + text)
                            yield key, None, None, None, text, name
                        tile = numbers[max(0, at - octave.step):at + octave.step + octave.window + octave.high - 1]
                        yield key, octave.low, at, tile.tobytes(), None, None

    yield from in_batches(rows(), schema, 2000)


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.binary()), ("period", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for key, low, boundary, words in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                octave = Octave(1, 4, 2, 2) if low == 1 else Octave(low, 2 * low, low, min(low, 8))
                for fragment in solve_tile(octave, boundary, np.frombuffer(words, np.int32).tolist()):
                    yield key, *fragment

    yield from in_batches(rows(), schema)


def collapse(text: bytes, runs: list[dict]) -> bytes:
    """The words of a text without those that any run only repeats, joined by single spaces."""
    words = text.split()
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, [run["start"] + run["period"] for run in runs], 1)
        np.add.at(change, [run["start"] + run["length"] for run in runs], -1)
        words = compress(words, (np.cumsum(change[:-1]) == 0).tolist())
    return b" ".join(words)


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every run of each text: the id column, ``runs`` and ``collapsed``, the text with each run said once.

    Words are separated by ASCII white space and compared as they are.  A run has at least ``LEAST`` words and ``TIMES``
    periods, its shortest period counts, and it cannot be extended.  ``runs`` has start
    (a word's number from 0), length and period in words, sorted; runs can overlap.  Null and blank texts have none and collapse to an
    empty text.  Repeated rows give repeated results.  Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    tiles = stored(texts.mapInArrow(_tiles, "key binary, low int, boundary bigint, words binary, text binary, id string"), "tiles")
    fragments = (tiles.where("low is not null").select("key", "low", "boundary", "words").repartition("key", "low", "boundary")
                 .mapInArrow(_fragments, "key binary, period bigint, first bigint, last bigint"))
    same = Window.partitionBy("key", "period").orderBy("first", "last")
    apart = F.col("first") > F.max("last").over(same.rowsBetween(Window.unboundedPreceding, -1))
    length = F.max("last") - F.min("first") + F.col("period")
    runs = (fragments.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("run", F.sum("apart").over(same.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("key", "period", "run").agg(F.min("first").alias("start"), length.alias("length"))
            .where((F.col("length") >= LEAST) & (F.col("length") >= TIMES * F.col("period")))
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(1))
            kept = [k for k, text in enumerate(texts) if not any(len(found) for _, found in boundaries(_numbered(text)))]
            yield pa.record_batch([batch.column(0).take(pa.array(kept, pa.int64())), pa.array([collapse(texts[k], []) for k in kept], pa.binary()).cast(pa.string())],
                                  names=["id", "collapsed"])

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [collapse(text, found or []) for text, found in zip(text_bytes(batch.column(2)), batch.column(1).to_pylist(), strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(short, pa.binary()).cast(pa.string())], names=["id", "runs", "collapsed"])

    none = F.array().cast(RUNS)
    repeating = (tiles.where("low is null").select("key", "id", "text").join(runs, "key", "left").select("id", F.coalesce("runs", none).alias("runs"), "text")
                 .mapInArrow(collapsed, f"id string, runs {RUNS}, collapsed string"))
    others = texts.mapInArrow(plain, "id string, collapsed string").select("id", none.alias("runs"), "collapsed")
    return repeating.unionByName(others).select(F.col("id").cast(kind).alias(id_col), "runs", "collapsed")
