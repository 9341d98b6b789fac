"""Exact join of documents whose sets of word shingles have a Jaccard similarity of at least 3/4.

Jaccard distance is a metric.  The pivots are single shingles: a document is
nearest to the pivots it contains and its home is the first of them in one order
of all shingles, rare ones first.  By the triangle inequality a linked document
can lack at most a quarter of its shingles, so each document is replicated into
the regions of its first quarter and linked documents always meet in one.  What is sent for this are short names of
regions and documents; regions in which the same documents met count once.

In a region, documents are narrowed down by a second metric that never exceeds
the true difference of two sets: the distance of their shingle counts over
hash ranges.  What stays together across regions forms families, which are
joined exactly, again in regions of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocorpus.llm.batches import SMALL_BATCHES, in_batches, stored, text_bytes
from geocorpus.llm.components import connected_components
from geocorpus.llm.hot_keys import join_by_key, likely_in
from geocorpus.llm.words import mix, shingle_set
from geocorpus.session import settings

SLICES = 512  # of the shingle hashes, or more if one would get over SLICE_SHINGLES
SLICE_SHINGLES = 8_000_000
HEAT_BITS = 20
HOT_RANGES = 1 << 16  # most common hash ranges whose order every task knows
MEMBERS = 64  # documents of a family in one region
GATHERED = 500_000
NAME_BYTES = 6  # of a document's key, where regions are sent; two documents with one name are both looked at
NO_ID = (1 << 63) - 1


def set_key(shingles: np.ndarray) -> int:
    """A 63-bit name of a shingle set."""
    total = int(np.add.reduce(mix(shingles * np.uint64(0x9E3779B97F4A7C15)))) + len(shingles)
    return total % (1 << 63)


def profile(shingles: np.ndarray) -> bytes:
    """Shingle counts over equal hash ranges, about eight to a range, in one byte each."""
    bits = min(12, max(4, int(len(shingles) / 8).bit_length()))
    return np.minimum(np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def leading_shingles(shingles: np.ndarray, heat: np.ndarray) -> np.ndarray:
    """The first quarter of a document's shingles and one more, in the common order: cool ranges first."""
    count = len(shingles) - -(-3 * len(shingles) // 4) + 1
    heats = heat[(shingles >> np.uint64(64 - HEAT_BITS)).astype(np.int64)]
    cool = shingles[heats == 0]
    if len(cool) >= count:
        return cool[:count]
    hot = heats > 0
    order = np.lexsort((shingles[hot], heats[hot]))
    return np.concatenate([cool, shingles[hot][order[:count - len(cool)]]])


def short_names(keys: np.ndarray) -> bytes:
    """The lowest ``NAME_BYTES`` bytes of each key."""
    return keys.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES].tobytes()


def from_short_names(names: bytes) -> np.ndarray:
    """The short names as numbers."""
    wide = np.zeros((len(names) // NAME_BYTES, 8), np.uint8)
    wide[:, :NAME_BYTES] = np.frombuffer(names, np.uint8).reshape(-1, NAME_BYTES)
    return wide.view("<i8").ravel()


def meetings(region: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents of regions that have at least two; a region is renamed after the set of its documents."""
    order = np.lexsort((name, region))
    region, name = region[order], name[order]
    new = np.concatenate([[True], (region[1:] != region[:-1]) | (name[1:] != name[:-1])])
    region, name = region[new], name[new]
    starts = np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1]]))
    counts = np.diff(np.append(starts, len(region)))
    together = np.add.reduceat(mix(name.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), starts).view(np.int64)
    met = np.repeat(counts > 1, counts)
    return np.repeat(together, counts)[met], name[met]


class Profiles:
    """Sizes and profiles of documents, to rule out pairs that cannot be linked."""

    def __init__(self, sizes: np.ndarray, profiles: list[bytes]):
        self.sizes, self.widths = sizes, np.array([len(p) for p in profiles])
        self.rows, self.tables = np.zeros(len(profiles), np.int64), {}
        for width in np.unique(self.widths):
            members = np.flatnonzero(self.widths == width)
            self.rows[members] = np.arange(len(members))
            self.tables[int(width)] = np.frombuffer(b"".join(profiles[m] for m in members), np.uint8).reshape(-1, width)

    def _at(self, documents: np.ndarray, width: int, narrow: int) -> np.ndarray:
        counts = self.tables[width][self.rows[documents]]
        return counts if width == narrow else np.minimum(counts.reshape(len(documents), narrow, -1).sum(axis=2), 255)

    def plausible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs can be linked: the profiles' distance bounds the sets' difference from below."""
        sizes = self.sizes[a] + self.sizes[b]
        keep = 4 * np.minimum(self.sizes[a], self.sizes[b]) >= 3 * np.maximum(self.sizes[a], self.sizes[b])
        widths = self.widths[a] * 8192 + self.widths[b]
        for pair in np.unique(widths[keep]):
            one, other = int(pair) // 8192, int(pair) % 8192
            members = np.flatnonzero(keep & (widths == pair))
            for part in np.array_split(members, len(members) * max(one, other) // GATHERED + 1):
                x, y = self._at(a[part], one, min(one, other)), self._at(b[part], other, min(one, other))
                distance = np.abs(x.astype(np.int16) - y.astype(np.int16)).sum(axis=1, dtype=np.int64)
                keep[part] = 7 * distance <= sizes[part]
        return keep


def region_links(regions: np.ndarray, documents: np.ndarray, profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all documents which may be linked within a region; rows are sorted by region."""
    starts = np.flatnonzero(np.concatenate([[True], regions[1:] != regions[:-1]]))
    sizes = np.diff(np.append(starts, len(regions)))
    size = np.repeat(sizes, sizes)
    place = np.arange(len(regions)) - np.repeat(starts, sizes)
    pairs = []
    for step in range(1, 16):  # small regions: all pairs, a step apart at a time
        first = np.flatnonzero((size <= 16) & (place + step < size))
        if len(first):
            pairs.append(np.stack([documents[first], documents[first + step]]))
    if pairs:
        low, high = (f(np.concatenate(pairs, axis=1), axis=0) for f in (np.min, np.max))
        joined = np.unique(low * len(profiles.sizes) + high)
        low, high = joined // len(profiles.sizes), joined % len(profiles.sizes)
        kept = profiles.plausible(low, high)
        pairs = [np.stack([low[kept], high[kept]])]
    for start, count in zip(starts[sizes > 16], sizes[sizes > 16], strict=True):
        rest = documents[start:start + count]  # larger regions: each document takes all it may be linked to out of the rest
        queue: list[int] = []
        while len(rest):
            pivot = queue.pop() if queue else None
            if pivot is None:
                pivot, rest = rest[0], rest[1:]
            near = profiles.plausible(np.full(len(rest), pivot), rest)
            if near.any():
                pairs.append(np.stack([np.full(int(near.sum()), pivot), rest[near]]))
                queue.extend(rest[near])
                rest = rest[~near]
    return tuple(np.unique(np.concatenate(pairs, axis=1), axis=1)) if pairs else (np.empty(0, np.int64),) * 2


def exact_links(sets: list[np.ndarray], left: list[int], right: list[int]) -> Iterator[tuple[int, int]]:
    """Linked pairs of a left and a right set, leaving out those already connected by earlier ones."""
    parents = list(range(len(sets)))

    def root(k: int) -> int:
        while parents[k] != k:
            parents[k] = k = parents[parents[k]]
        return k

    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    numbers = np.split(numbers, np.cumsum([len(s) for s in sets])[:-1])
    marks = np.zeros(max(int(n.max()) for n in numbers) + 1, np.int64)
    sizes, others = np.array([len(sets[k]) for k in right]), np.concatenate([numbers[k] for k in right])
    starts = np.cumsum(sizes) - sizes
    for k in left:
        marks[numbers[k]] = 1
        shared = np.add.reduceat(marks[others], starts)
        marks[numbers[k]] = 0
        for m in np.flatnonzero(100 * shared >= 75 * (sizes + len(sets[k]) - shared)):
            one, other = root(k), root(right[m])
            if one != other:
                parents[max(one, other)] = min(one, other)
                yield k, right[m]


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Hash of a document's id and text, which tells rows apart that have only one of them in common."""
    return F.xxhash64(id_col, text_col)


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents connected by links: the id column, ``n_shingles``, ``component_id``, ``row_key`` and ``kept``.

    Words are split at ASCII white space, A-Z lower-cased; a text of fewer than
    five words is one shingle.  Null and blank texts have no shingles and are
    linked with nothing.  ``component_id`` is the smallest id reachable by
    links.  Ids are integers; of rows that repeat one, each is linked by its own text.  Rows without an id
    are linked like others and come last by id.  ``kept`` marks one document of each group, that with
    the smallest id (rows that repeat it are marked alike), and every document without shingles.  ``row_key`` is ``row_key()`` of the row.
    """
    with settings(docs.sparkSession, SMALL_BATCHES):
        return _join_in_regions(docs, id_col, text_col)


def _join_in_regions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc"), row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heat, names = np.zeros(1 << HEAT_BITS, np.int64), ["doc", "row", "size", "key", "profile", "range", "heat"]
        for batch in batches:
            rows = []
            for text in text_bytes(batch.column(2)):
                shingles = shingle_set(text)
                np.add.at(heat, (shingles >> np.uint64(64 - HEAT_BITS)).astype(np.int64), 1)
                rows.append((len(shingles), set_key(shingles), profile(shingles)))
            if rows:
                sizes, keys, profiles = zip(*rows, strict=True)
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(profiles, pa.binary()),
                                       pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.int64())], names=names)
        hot = np.flatnonzero(heat >= max(8, 4 * heat.mean()))
        none = pa.nulls(len(hot), pa.int64())
        yield pa.record_batch([none, none, none, none, pa.nulls(len(hot), pa.binary()), pa.array(hot.astype(np.int32)), pa.array(heat[hot])], names=names)

    described = stored(texts.mapInArrow(describe, "doc bigint, row bigint, size bigint, key bigint, profile binary, range int, heat bigint"), "shingle-sets")
    rows = described.where("range is null")
    nodes = stored(rows.where("size > 0").groupBy("key")
                   .agg(F.min(F.struct("doc", "row")).alias("first"), F.count(F.lit(1)).alias("uses"), F.first("size").alias("size"), F.first("profile").alias("profile")), "distinct-sets")
    hottest = described.where("range is not null").groupBy("range").agg(F.sum("heat").alias("heat")).orderBy(F.desc("heat"), "range").limit(HOT_RANGES)
    heat = np.zeros(1 << HEAT_BITS, np.int32)
    for row in hottest.collect():
        heat[row.range] = min(row.heat, 2**31 - 1)
    shared_heat = spark.sparkContext.broadcast(heat)
    slices = max(SLICES, (rows.agg(F.sum("size")).first()[0] or 0) // 4 // SLICE_SHINGLES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heat, seen = shared_heat.value, set()
        schema = pa.schema([("slice", pa.int32()), ("regions", pa.binary()), ("keys", pa.binary())])

        def gathered() -> Iterator[tuple]:
            regions, keys, count = [], [], 0
            for batch in batches:
                for text in text_bytes(batch.column(0)):
                    shingles = shingle_set(text)
                    if len(shingles) and (key := set_key(shingles)) not in seen:
                        seen.add(key)
                        regions.append(leading_shingles(shingles, heat))
                        keys.append(np.full(len(regions[-1]), key, np.int64))
                        count += len(regions[-1])
                if count >= GATHERED:
                    yield from sliced(regions, keys)
                    regions, keys, count = [], [], 0
            if count:
                yield from sliced(regions, keys)

        def sliced(regions: list, keys: list) -> Iterator[tuple]:
            region, key = np.concatenate(regions), np.concatenate(keys)
            mixed = mix(region)
            part = (mixed % np.uint64(slices)).astype(np.int32)
            region = (mixed >> np.uint64(32)).astype(np.uint32)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(slices + 1))
            for k in range(slices):
                members = order[cuts[k]:cuts[k + 1]]
                if len(members):
                    yield k, region[members].tobytes(), short_names(key[members])

        yield from in_batches(gathered(), schema, 64)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((k, r, d) for batch in batches for k, r, d in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for _, slice_ in groupby(pieces, itemgetter(0)):
            regions, names = zip(*((np.frombuffer(r, np.uint32), from_short_names(d)) for _, r, d in slice_), strict=True)
            region, name = meetings(np.concatenate(regions), np.concatenate(names))
            for at in range(0, len(region), 100_000):
                yield pa.record_batch([pa.array(region[at:at + 100_000]), pa.array(name[at:at + 100_000])], names=["region", "name"])

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if rows:
            region, node, size = (np.concatenate([b.column(k).to_numpy() for b in rows]) for k in range(3))
            profiles = [p for b in rows for p in b.column(3).to_pylist()]
            nodes, first, document = np.unique(node, return_index=True, return_inverse=True)
            order = np.argsort(region, kind="stable")
            a, b = region_links(region[order], document[order], Profiles(size[first], [profiles[k] for k in first]))
            yield pa.record_batch([pa.array(nodes[a]), pa.array(nodes[b])], names=["a", "b"])

    sent = texts.select("text").mapInArrow(send, "slice int, regions binary, keys binary")
    met = sent.repartition("slice").sortWithinPartitions("slice").mapInArrow(meet, "region bigint, name bigint").distinct()
    named = nodes.withColumn("name", F.col("key").bitwiseAND(F.lit((1 << 8 * NAME_BYTES) - 1)))
    plausible = (met.join(named, "name").select("region", "key", "size", "profile").repartition("region")
                 .mapInArrow(narrow, "a bigint, b bigint"))
    families = connected_components(plausible)

    counts = stored(families.groupBy("component_id").agg(F.count(F.lit(1)).alias("uses")), "family-sizes").withColumn("parts", F.ceil(F.col("uses") / MEMBERS).cast("int"))
    members = stored(join_by_key(families, counts, ["component_id"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
                     .join(nodes.select(F.col("key").alias("id"), "first.row"), "id"), "family-members")
    part, other = F.col("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    regions = (likely_in(texts, members, "row").join(members, "row").withColumn("other", other)
               .select(F.col("component_id").alias("family"), F.least(part, "other").alias("low"), F.greatest(part, "other").alias("high"), "part", "id", "text")
               .repartition("family", "low", "high").sortWithinPartitions("family", "low", "high", "id"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(region: tuple, rows: list) -> Iterator[tuple[int, int]]:
            if len(rows) > 1:
                left = [k for k, r in enumerate(rows) if r[0] == region[1]]
                right = [k for k, r in enumerate(rows) if r[0] == region[2]]
                if left and right:
                    for a, b in exact_links([r[2] for r in rows], left, right):
                        yield rows[a][1], rows[b][1]

        def found() -> Iterator[tuple[int, int]]:
            region, rows = None, []
            for batch in batches:
                columns = [batch.column(k).to_pylist() for k in range(5)]
                for family, low, high, part, key, text in zip(*columns, text_bytes(batch.column(5)), strict=True):
                    if (family, low, high) != region:
                        yield from links(region, rows)
                        region, rows = (family, low, high), []
                    rows.append((part, key, shingle_set(text)))
            yield from links(region, rows)

        yield from in_batches(found(), pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    groups = connected_components(regions.mapInArrow(join, "a bigint, b bigint"))
    grouped = stored(nodes.select("key", "first", F.col("uses").alias("copies")).join(groups.withColumnRenamed("id", "key"), "key", "left")
                     .withColumn("component_id", F.coalesce("component_id", "key")), "grouped-sets")
    kept = stored(grouped.groupBy("component_id").agg(F.min("first").alias("kept"), F.count(F.lit(1)).alias("uses")), "kept-documents")
    classes = stored(join_by_key(grouped, kept, ["component_id"]).select("key", "kept", F.col("copies").alias("uses")), "classes")
    alone = F.struct("doc", "row")
    return (join_by_key(rows.select("doc", "row", "size", F.when(F.col("size") > 0, F.col("key")).otherwise(F.col("row")).alias("key")), classes, ["key"], "left")
            .withColumn("kept", F.when(F.col("size") > 0, F.coalesce("kept", alone)).otherwise(alone))
            .select(F.nullif("doc", F.lit(NO_ID)).cast(docs.schema[id_col].dataType).alias(id_col), F.col("size").alias("n_shingles"), F.nullif("kept.doc", F.lit(NO_ID)).alias("component_id"),
                    F.col("row").alias("row_key"), F.col("kept").eqNullSafe(alone).alias("kept")))
