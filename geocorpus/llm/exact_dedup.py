"""Exact deduplication of texts by an exchange of compressed fingerprints.

Every task hashes its texts, sorts the distinct fingerprints and sends each
owner of a range of fingerprints its part as a Golomb-Rice code, a few bits
per text.  An owner answers every sender with a bitmap of the fingerprints that
others have sent too.  Only texts marked there, or repeated within one task, are
suspects: they alone are shuffled again and compared in full, by the SHA-256
digest of all their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocorpus.llm.batches import in_batches, stored, task_number, text_bytes

SPACE = b" \t\n\v\f\r"
FINGERPRINT_BITS = 40
TEXTS_PER_SENDER = 100_000


def rice_encode(values: np.ndarray, bits: int = FINGERPRINT_BITS) -> bytes:
    """Sorted distinct integers below ``2 ** bits``: gaps as unary quotients, then remainders of a fixed width."""
    gaps = np.diff(values.astype(np.int64), prepend=np.int64(-1)) - 1
    width = max(0, int(np.log2(max(1.0, 0.69 * 2**bits / max(1, len(values))))))
    quotients = gaps >> width
    unary = np.zeros(int((quotients + 1).sum()), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    low = (gaps[:, None] >> np.arange(width)) & 1
    head = np.array([len(values), width, len(unary)], "<u4").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(low.astype(np.uint8)).tobytes()


def rice_decode(code: bytes) -> np.ndarray:
    """The integers that ``rice_encode`` was given."""
    count, width, length = (int(x) for x in np.frombuffer(code, "<u4", 3))
    body = np.frombuffer(code, np.uint8, offset=12)
    split = -(-length // 8)
    quotients = np.diff(np.flatnonzero(np.unpackbits(body[:split], count=length)), prepend=-1) - 1
    low = np.unpackbits(body[split:], count=count * width).reshape(count, width).astype(np.int64)
    gaps = (quotients.astype(np.int64) << width) + (low << np.arange(width)).sum(axis=1, dtype=np.int64)
    return np.cumsum(gaps + 1) - 1


def repeated_elsewhere(messages: pd.DataFrame) -> pd.DataFrame:
    """An owner's answers: for each sender, a bitmap of the fingerprints that another sender has as well."""
    lists = [rice_decode(code) for code in messages["code"]]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    repeated = values[counts > 1]
    marks = [np.isin(x, repeated, assume_unique=True) for x in lists]
    answers = pd.DataFrame({"_sender": messages["sender"], "_owner": messages["owner"],
                            "marks": [np.packbits(m, bitorder="little").tobytes() for m in marks]})
    return answers[[bool(m.any()) for m in marks]]


def dedup_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts and choose one row to stay; one row per input row.

    Texts are equal if they are once all ASCII white space is deleted; null
    counts as empty.  Columns: the id column, ``keep_id`` (id of the row that
    stays: most code points in the original text, then smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.
    Of rows that repeat an id and its text, all are marked alike.
    """
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = T.StructType([T.StructField("doc", docs.schema[id_col].dataType), T.StructField("digest", T.BinaryType()),
                           T.StructField("points", T.LongType()), T.StructField("sender", T.LongType()), T.StructField("owner", T.IntegerType()),
                           T.StructField("place", T.IntegerType()), T.StructField("again", T.BooleanType()), T.StructField("code", T.BinaryType())])
    names = schema.names

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, task_number() << 24

        def flush() -> Iterator[pa.RecordBatch]:
            ids, digests, points = (pa.concat_arrays([part[k] for part in held]) for k in range(3))
            prints = np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), "<u8")
            owner = ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
            order = prints & np.uint64((1 << FINGERPRINT_BITS) - 1)
            distinct, index, counts = np.unique(np.stack([owner, order.astype(np.int64)]), axis=1, return_inverse=True, return_counts=True)
            index = index.ravel()
            starts = np.searchsorted(distinct[0], np.arange(owners + 1))
            columns = [ids, digests, points, pa.array(np.full(len(owner), number)), pa.array(owner.astype(np.int32)),
                       pa.array((index - starts[owner]).astype(np.int32)), pa.array(counts[index] > 1), pa.nulls(len(owner), pa.binary())]
            yield pa.record_batch(columns, names=names)
            arrow = pa.schema([pa.field(n, c.type) for n, c in zip(names, columns, strict=True)])
            yield from in_batches(((None, None, None, number, o, None, None, rice_encode(distinct[1, starts[o]:starts[o + 1]]))
                                   for o in range(owners) if starts[o] < starts[o + 1]), arrow)

        for batch in batches:
            texts = text_bytes(batch.column(1))
            digests = [hashlib.sha256(t.translate(None, SPACE)).digest() for t in texts]
            held.append((batch.column(0), pa.array(digests, pa.binary()), batch.column(2)))
            size += len(texts)
            if size >= TEXTS_PER_SENDER:
                yield from flush()
                held, size, number = [], 0, number + 1
        if size:
            yield from flush()

    points = F.coalesce(F.length(text_col), F.lit(0)).cast("bigint")
    sent = stored(docs.select(id_col, text_col, points.alias("_points")).mapInArrow(send, schema), "fingerprints")
    answers = (sent.where("code is not null").select("sender", "owner", "code").groupBy("owner")
               .applyInPandas(repeated_elsewhere, "_sender bigint, _owner int, marks binary"))
    mark = F.conv(F.hex(F.substring("marks", (F.col("place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    suspect = F.col("again") | F.coalesce(F.call_function("getbit", mark, F.col("place") % 8) == 1, F.lit(False))
    checked = (sent.where("code is null").join(answers, (F.col("sender") == F.col("_sender")) & (F.col("owner") == F.col("_owner")), "left")
               .select("doc", "digest", "points", suspect.alias("suspect")))
    suspects = checked.where("suspect")
    first = F.min(F.struct((-F.col("points")).alias("p"), F.col("doc").isNull().alias("n"), "doc"))
    # Written out, so that the join below reads two shuffles and Spark can split a text with very many copies.
    groups = stored(suspects.groupBy(F.col("digest").alias("_digest"))
                    .agg(first["doc"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    alone = checked.where("not suspect").select("doc", "digest", F.col("doc").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    grouped = suspects.join(groups, F.col("digest") == F.col("_digest")).select("doc", "digest", "keep_id", "group_size")
    return alone.unionAll(grouped).select(F.col("doc").alias(id_col), "keep_id", "group_size", F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept"),
                                          F.lower(F.hex("digest")).alias("text_sha256"))
