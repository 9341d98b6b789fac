"""Text quality from compression: does a text compress better beside good or beside bad examples?

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad.  A text's compressed sizes under both, divided by its length, go
through a logistic curve fitted to labelled texts that are in neither
dictionary, which turns them into the probability that the text is good.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocorpus.llm.batches import text_bytes

SAMPLE_ROWS = 4000  # labelled rows of each class that a model is fitted on, at most
SAMPLE_BYTES = 16 << 20  # of their texts, for each class
DICTIONARY_BYTES = 112 << 10
LEVEL = 3


@dataclass
class QualityModel:
    """Two dictionaries and the curve that calibrates them; small enough to travel with every task."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        dictionaries = [zstandard.ZstdCompressionDict(d) for d in (self.good, self.bad)]
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_checksum=False, write_content_size=False,
                                         write_dict_id=False) for d in dictionaries]

    def score(self, texts: list[bytes], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
        """Probability of being good, for each text."""
        return 1 / (1 + np.exp(-np.clip(features(texts, compressors) @ self.weights, -30, 30)))


def features(texts: list[bytes], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """The normalised size difference, how well the text compresses at all, and their curvature."""
    sizes = np.array([[len(c.compress(t)) for c in compressors] for t in texts], float).reshape(-1, 2)
    length = np.array([len(t) for t in texts], float) + 8
    difference = (sizes[:, 1] - sizes[:, 0]) / sizes.max(axis=1, initial=1)
    ratio = sizes.min(axis=1, initial=1 << 62) / length
    size = np.log(length) / 10
    return np.stack([np.ones(len(texts)), difference, ratio, size, difference**2, ratio**2, size**2,
                     difference * ratio, difference * size, ratio * size], axis=1)


def logistic_fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 60) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (y - p) - penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1]), gradient)
        weights += step * min(1, 5 / (np.abs(step).max() + 1e-9))
    return weights


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or with few texts their own bytes as one."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, sum(map(len, texts)) // 4)), texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES] or b"\n" * 8


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on a bounded sample of labelled texts, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored).
    Half of each class builds its dictionary, the other half fits the curve,
    weighted by how common the classes are among all labels.
    """
    known = labels.where("quality is not null").select("doc_id", "quality").distinct()
    shares = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    order = F.xxhash64(F.lit(4), "doc_id")
    chosen = [known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(sample_rows) for q in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
            .withColumn("_bytes", F.length(F.col("text").cast("binary"))).where("_bytes > 0 and _bytes < 1000000"))
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    room = {0: SAMPLE_BYTES, 1: SAMPLE_BYTES}
    for row in rows.select("quality", "text").toLocalIterator():
        text = row.text.encode("utf-8", "replace")
        if room[row.quality] > len(text):
            texts[row.quality].append(text)
            room[row.quality] -= len(text)
    for group in texts.values():
        group.sort(key=lambda text: zlib.crc32(text))
    model = QualityModel(_dictionary(texts[1][::2]), _dictionary(texts[0][::2]), np.zeros(10))
    held = texts[1][1::2] + texts[0][1::2]
    if held:
        y = np.repeat([1.0, 0.0], [len(texts[1][1::2]), len(texts[0][1::2])])
        weights = logistic_fit(features(held, model.compressors()), y)
        sampled = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
        weights[0] += np.log((shares.get(1, 0) + 0.5) / (shares.get(0, 0) + 0.5)) - sampled
        model.weights = weights
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1) of every text; null texts score as empty ones."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.score(text_bytes(batch.column(1)), compressors))], names=[id_col, "score"])

    schema = T.StructType([docs.schema[id_col], T.StructField("score", T.DoubleType())])
    return docs.select(id_col, text_col).mapInArrow(score, schema)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``, with their columns unchanged."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            good = model.score(text_bytes(batch.column(batch.schema.get_field_index(text_col))), compressors) >= threshold
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)
