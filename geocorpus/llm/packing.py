"""Packing of tokenised documents into training sequences of a fixed length.

Bounded-space online best fit: a task keeps a fixed number of open sequences
and puts each piece where it leaves the least room.  The free room of the open
sequences is kept as a bitset, so the best one is the lowest bit at or above
the piece's length.  When nothing fits and no more may be opened, the fullest
sequence is closed.  At the end of a task, sequences still open are packed into
one another.  Tasks pack their own rows: nothing is shuffled.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocorpus.llm.batches import in_batches, text_bytes
from geocorpus.llm.vocabulary import Vocabulary

KEPT_WORDS = 500_000
SEQUENCES_PER_TASK = 1 << 36


class WordIds(dict):
    """Token ids of a word as little-endian 32-bit bytes, filled on demand by the tokenizer library."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.merge = self.vocabulary.library.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        vocabulary, ids = self.vocabulary, []
        for part in vocabulary.parts(word.decode("utf-8", "replace")):
            if part in vocabulary.special_ids:
                ids.append(vocabulary.special_ids[part])
            else:
                ids += [token.id for piece in vocabulary.pieces(part) for token in self.merge(piece)]
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def of_text(self, text: bytes) -> bytes:
        """Token ids of a whole text."""
        if len(self) > KEPT_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The table of a vocabulary file, kept for the next task of this worker."""
    return WordIds(path)


class OpenSequences:
    """Open sequences by free room; ``rooms`` has bit r set if one has r tokens free."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most, self.count, self.rooms = capacity, most, 0, 0
        self.by_room: dict[int, list[list]] = {}

    def _put(self, room: int, items: list) -> None:
        self.by_room.setdefault(room, []).append(items)
        self.rooms |= 1 << room
        self.count += 1

    def _take(self, at_least: int) -> tuple[int, list] | None:
        fitting = self.rooms >> at_least
        if not fitting:
            return None
        room = at_least + (fitting & -fitting).bit_length() - 1
        items = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.count -= 1
        return room, items

    def add(self, length: int, items: list) -> list[list]:
        """Place items of a total length; returns the sequences that this closes."""
        closed = []
        best = self._take(length)
        if best is None:
            if self.count >= self.most:
                closed.append(self._take(0)[1])
            best = self.capacity, []
        room, held = best
        held.extend(items)
        if room == length:
            closed.append(held)
        else:
            self._put(room - length, held)
        return closed

    def rest(self) -> Iterator[list]:
        """All open sequences, packed into one another, longest first."""
        left = sorted(((self.capacity - room, items) for room, group in self.by_room.items() for items in group),
                      key=lambda x: -x[0])
        merged = OpenSequences(self.capacity, len(left) + 1)
        for length, items in left:
            yield from merged.add(length, items)
        for group in merged.by_room.values():
            yield from group


def file_place() -> Column:
    """A number that rises with the place, in a table that Spark wrote, of the stretch of a file that a row is read from.

    Files are numbered in their names by the task that wrote them.  The stretch's first byte is added, which leaves
    room for a sequence for each byte.  Rows that come from no such file have their task's number.
    """
    file = F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast("bigint")
    return F.coalesce(file * SEQUENCES_PER_TASK + F.input_file_block_start(), F.spark_partition_id().cast("bigint") * SEQUENCES_PER_TASK)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, separator: int = 1, open_sequences: int = 128,
                   with_ids: bool = False, in_file_order: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    A document is its token ids followed by ``separator``.  Only documents
    longer than a sequence are cut, into full pieces and a last one that may be
    shorter.  Columns: the id column, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``sequence_id``, ``offset`` (place in the
    sequence, without gaps) and, if asked for, ``ids``.  Null and empty texts
    are just the separator; repeated rows are packed each.

    With ``in_file_order``, ``docs`` is a table that one job has written in the order of training.  Its files are
    then packed each on their own, and sequences are numbered in the order of the files and the rows in them.
    """
    fields = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
              T.StructField("ids_crc32", T.LongType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    fields += [T.StructField("ids", T.BinaryType())] * with_ids
    schema = T.StructType([docs.schema[id_col], *fields])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, id_type = word_ids(tokenizer), pa.int64()
        end, width = separator.to_bytes(4, "little"), 4 * capacity

        def documents() -> Iterator[tuple]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field(0).type
                yield from zip(batch.column(2).to_pylist(), batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True)

        def closed(group: Iterator[tuple]) -> Iterator[list]:
            sequences = OpenSequences(capacity, open_sequences)
            for _, doc, text in group:
                ids = lookup.of_text(text) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    item = (doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None)
                    yield from sequences.add(item[3], [item])
            yield from sequences.rest()

        def rows() -> Iterator[tuple]:
            for number, group in groupby(documents(), itemgetter(0)):
                for n, items in enumerate(closed(group), number):
                    offset = 0
                    for doc, piece, start, length, crc, part in items:
                        yield (doc, piece, start, length, crc, n, offset) + (part,) * with_ids
                        offset += length

        out = rows()
        first = next(out, None)
        if first is not None:
            types = [id_type, pa.int32(), *[pa.int64()] * 5, *[pa.binary()] * with_ids]
            arrow = pa.schema([pa.field(f.name, t) for f, t in zip(schema, types, strict=True)])
            yield from in_batches((row for part in ([first], out) for row in part), arrow)

    first_number = file_place() if in_file_order else F.spark_partition_id().cast("bigint") * SEQUENCES_PER_TASK
    return docs.select(id_col, text_col, first_number.alias("__first_number")).mapInArrow(pack, schema)
