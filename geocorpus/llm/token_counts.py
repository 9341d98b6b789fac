"""Token counts of texts under a byte-pair vocabulary, without producing token ids.

Each piece of text starts as a linked list of symbols.  A heap holds the
adjacent pairs that the vocabulary can merge; the pair of lowest rank is merged
until none is left.  The piece's token count is its number of symbols less the
number of merges.  Counts of words seen before are kept in a bounded table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from geocorpus.llm.batches import text_bytes
from geocorpus.llm.vocabulary import Vocabulary

KEPT_WORDS = 500_000


def merges_in(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges the ranked pairs allow in a list of symbols (which is used up)."""
    end = len(symbols)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    heap = [(rank, i) for i in range(end - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if j == end or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two has been merged since
        symbols[i] += symbols[j]
        symbols[j] = ""
        after[i], after[j] = after[j], end
        merges += 1
        if after[i] < end:
            before[after[i]] = i
            if (rank := ranks.get((symbols[i], symbols[after[i]]))) is not None:
                heapq.heappush(heap, (rank, i))
        if before[i] >= 0 and (rank := ranks.get((symbols[before[i]], symbols[i]))) is not None:
            heapq.heappush(heap, (rank, before[i]))
    return merges


class WordCounts(dict):
    """Token count by word (UTF-8 bytes without ASCII white space), filled on demand."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        model = self.vocabulary.stated["model"]
        merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.suffix = model.get("end_of_word_suffix") or ""
        self.pieces: dict[str, int] = {}

    def _piece(self, piece: str) -> int:
        count = self.pieces.get(piece)
        if count is None:
            symbols = [*piece[:-1], piece[-1] + self.suffix]
            count = self.pieces[piece] = len(symbols) - merges_in(symbols, self.ranks)
        return count

    def __missing__(self, word: bytes) -> int:
        vocabulary, count = self.vocabulary, 0
        for part in vocabulary.parts(word.decode("utf-8", "replace")):
            count += 1 if part in vocabulary.special_ids else sum(map(self._piece, vocabulary.pieces(part)))
        self[word] = count
        return count

    def of_text(self, text: bytes) -> int:
        """Token count of a whole text."""
        if len(self) > KEPT_WORDS:
            self.clear()
            self.pieces.clear()
        return sum(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_counts(path: str) -> WordCounts:
    """The table of a vocabulary file, kept for the next task of this worker."""
    return WordCounts(path)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text: the id column, ``n_bytes`` and ``n_tokens``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file whose pieces never
    span ASCII white space.  Special tokens written out in a text count as one
    token each, as the library has it; none are added.  Null texts are empty
    and have no tokens; repeated rows are counted each.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(tokenizer)
        for batch in batches:
            texts = text_bytes(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(map(len, texts), pa.int64()),
                                   pa.array(map(counts.of_text, texts), pa.int64())], names=[id_col, "n_bytes", "n_tokens"])

    schema = T.StructType([docs.schema[id_col], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(count, schema)
