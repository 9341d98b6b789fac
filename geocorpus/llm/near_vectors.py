"""Near-duplicate embeddings: links between vectors of one label whose cosine reaches a threshold.

Equal vectors are merged first.  The others of a label are dealt over shards of
bounded size, each with a small-world graph, and every vector is looked up in every shard
of its label.  A lookup whose beam is full of links is repeated with a wider
one, in the end as a scan of the shard.  An audit of each shard compares a
sample of lookups with scans and widens all beams until enough links are found;
if even the widest beam misses too many, all lookups scan the shard.
Links count only after their cosine is computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocorpus.llm.batches import stored
from geocorpus.llm.components import connected_components
from geocorpus.llm.small_world import BATCH, SmallWorld

SHARD_VECTORS = 16_384
FIRST_BEAM, WIDEST_BEAM = 32, 128
AUDITED, RECALL = 64, 0.98


class Shard:
    """The vectors of one shard, their graph, and the components that links within the shard form."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, threshold: float):
        self.ids, self.copies, self.threshold = ids, copies, threshold
        self.vectors = unit(vectors)
        self.narrow = self.vectors.astype(np.float32)
        self.graph = SmallWorld(self.narrow)
        self.parents = np.arange(len(ids))
        self.beam = FIRST_BEAM
        self._audit()

    def scan(self, queries: np.ndarray) -> list[np.ndarray]:
        """Exact links of some queries."""
        return [np.flatnonzero(row) for row in queries @ self.vectors.T >= self.threshold]

    def _audit(self) -> None:
        sample = self.vectors[::max(1, len(self.ids) // AUDITED)]
        wanted = self.scan(sample)
        while self.beam <= WIDEST_BEAM:  # beyond it, lookups are scans
            found = self.links(sample)
            if sum(map(len, found)) >= RECALL * sum(map(len, wanted)):
                break
            self.beam *= 2

    def links(self, queries: np.ndarray) -> list[np.ndarray]:
        """Places of the vectors linked with each query (a query finds itself too)."""
        out: list[np.ndarray] = [np.empty(0, np.int64)] * len(queries)
        open_, beam = np.arange(len(queries)), self.beam
        while len(open_) and beam <= WIDEST_BEAM:
            found, scores = self.graph.search(queries[open_].astype(np.float32), beam)
            full = scores[:, -1] >= self.threshold - 1e-5
            for k in np.flatnonzero(~full & (scores[:, 0] >= self.threshold - 1e-5)):
                near = found[k][scores[k] >= self.threshold - 1e-5]
                out[open_[k]] = near[self.vectors[near] @ queries[open_[k]] >= self.threshold]
            open_, beam = open_[full], beam * 4
        for k, near in zip(open_, self.scan(queries[open_]), strict=True):
            out[k] = near
        return out

    def root(self, place: int) -> int:
        while self.parents[place] != place:
            self.parents[place] = place = self.parents[self.parents[place]]
        return place

    def own_links(self) -> Iterator[tuple[int, int, list[int]]]:
        """For each vector: its id, the number of others linked within the shard, and its component's first id."""
        counts = np.zeros(len(self.ids), np.int64)
        for at in range(0, len(self.ids), BATCH):
            for k, near in enumerate(self.links(self.vectors[at:at + BATCH]), at):
                counts[k] = self.copies[near[near != k]].sum()
                for root in {self.root(p) for p in np.unique(self.parents[near])}:
                    mine = self.root(k)
                    self.parents[max(mine, root)] = min(mine, root)
        for k, count in enumerate(counts):
            yield int(self.ids[k]), int(count), [int(self.ids[self.root(k)])]

    def other_links(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """The same for vectors of other shards, with the first id of each component they are linked to."""
        queries = unit(vectors)
        for at in range(0, len(ids), BATCH):
            for k, near in enumerate(self.links(queries[at:at + BATCH]), at):
                if len(near):
                    yield int(ids[k]), int(self.copies[near].sum()), [int(self.ids[r]) for r in {self.root(p) for p in np.unique(self.parents[near])}]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_vectors(rows: DataFrame, threshold: float = 0.93, shard_vectors: int = SHARD_VECTORS, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept`` (smallest id of its component).

    Vectors are compared if their labels are equal and not null and their
    lengths agree.  Null, empty and zero vectors and those with null or
    non-finite parts have no links.  Repeated rows are linked like other equal vectors.
    """
    vector = F.col(vector_col)
    usable = (F.col(label_col).isNotNull() & vector.isNotNull() & F.col(id_col).isNotNull()
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0))
    usable = F.coalesce(usable, F.lit(False))
    keys = {f"_k{k}": F.when(F.col("_usable"), F.xxhash64(F.lit(k), "_label", "_vector")).otherwise(F.xxhash64(F.lit(k), id_col)) for k in (1, 2)}
    keyed = rows.select(F.col(id_col), F.col(label_col).alias("_label"), vector.alias("_vector"), usable.alias("_usable")).withColumns(keys)
    distinct = stored(keyed.where("_usable").groupBy("_k1", "_k2").agg(
        F.min(id_col).cast("bigint").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("_label").alias("label"), F.first("_vector").alias("vector"))
        .withColumn("width", F.size("vector")), "vectors")
    shards = distinct.groupBy("label", "width").agg(F.ceil(F.count(F.lit(1)) / shard_vectors).cast("int").alias("shards"))
    dealt = distinct.join(shards, ["label", "width"]).withColumn("home", F.pmod("_k2", "shards").cast("int"))
    lookups = (dealt.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
               .select("label", "width", "shard", (F.col("shard") != F.col("home")).alias("visits"), "id", "copies", "vector")
               .repartition("label", "width", "shard").sortWithinPartitions("label", "width", "shard", "visits", "id"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs() -> Iterator[tuple]:
            """Stretches of rows of one shard that are all its own or all visitors."""
            for batch in batches:
                keys = list(zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True))
                cuts = [0, *(k for k in range(1, len(keys)) if keys[k] != keys[k - 1]), len(keys)]
                for at, end in zip(cuts, cuts[1:]):
                    if end > at:
                        part = batch.slice(at, end - at)
                        yield (keys[at][:3], keys[at][3], part.column(4).to_numpy(), part.column(5).to_numpy(),
                               part.column(6).flatten().to_numpy().reshape(end - at, -1))

        def found() -> Iterator[tuple[int, int, list[int]]]:
            key, own, shard = None, [], None

            def opened() -> Shard:
                return Shard(*(np.concatenate(x) for x in zip(*own, strict=True)), threshold)

            for now, visits, ids, copies, vectors in runs():
                if now != key:
                    if own and shard is None:
                        yield from opened().own_links()
                    key, own, shard = now, [], None
                if not visits:
                    own.append((ids, copies, vectors))
                    continue
                if own and shard is None:
                    shard = opened()
                    yield from shard.own_links()
                if shard:
                    yield from shard.other_links(ids, vectors)
            if own and shard is None:
                yield from opened().own_links()

        out = list(zip(*found(), strict=True))
        if out:
            yield pa.record_batch([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.list_(pa.int64()))],
                                  names=["id", "links", "peers"])

    links = stored(lookups.mapInArrow(link, "id bigint, links bigint, peers array<bigint>"), "vector-links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.explode("peers").alias("b")))
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = distinct.select("_k1", "_k2", "id", "copies").join(counted, "id").join(groups, "id", "left")
    component = F.coalesce("component_id", "id", F.col(id_col)).cast("bigint")
    return (keyed.select(id_col, "_k1", "_k2").join(classes, ["_k1", "_k2"], "left")
            .select(F.col(id_col), (F.coalesce(F.col("copies") - 1 + F.col("links"), F.lit(0))).alias("n_links"), component.alias("component_id"),
                    F.col(id_col).eqNullSafe(component).alias("kept")))
