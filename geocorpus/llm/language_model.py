"""Log-probabilities of texts under a log-bilinear neural model trained on the corpus.

Spark counts words and word pairs over all training texts.  The model gives the
most frequent words, and classes of the others, a vector each as context and
as target; their product plus a bias is a log-score.  Noise-contrastive
estimation fits the vectors: tell the pairs that were seen from pairs with a
random second word.  The noise is summed over the whole vocabulary with its
expected weight rather than drawn, so training has no sampling error.  Products
of the two vector tables, normalised over all targets, give log-probabilities.

A word's context is the last frequent word before it, or the start of the text.
A rarer word has its class's probability times its share of the class in that
context.  For this share, rarer words get vectors too, class by class: with
the contexts' vectors given, words can be fitted apart from each other, each from the mean
of its contexts alone.  So the number of words with vectors grows with the
corpus, up to what a task can hold; words beyond keep their smoothed share.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocorpus.llm.batches import stored, task_number, text_bytes
from geocorpus.llm.words import lower_bytes

CLASSES = 64
TARGETS = 4096  # classes first, then the most frequent words
COMMON = 1 << 18  # most words whose counts and vectors every task holds; the others are joined
COUNT_STEPS = 16  # steps per doubling when the least count of these words is sought
CONTEXTS_PER_BLOCK = 64
TOKENS_AT_ONCE = 400_000
END = xxhash.xxh3_64_intdigest(b" end") >> 1  # no word has a space
WIDTH, NOISE, EPOCHS, RATE = 32, 20.0, 25, 0.02
RARE_WIDTH, RARE_PENALTY, MOST_LIFT = 16, 2.0, 12.0


def word_class(word: bytes) -> int:
    """The class of a rare word, by its ending."""
    return zlib.crc32(word[-2:]) % CLASSES


def token_streams(texts: list[bytes]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Words and their 63-bit hashes for some texts at a time, each text with an end; and where texts start."""
    words: list[bytes] = []
    starts: list[int] = []
    for k, text in enumerate(texts):
        starts.append(len(words))
        words += lower_bytes(text).split()
        words.append(b" end")
        if len(words) >= TOKENS_AT_ONCE or k == len(texts) - 1:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) >> np.uint64(1)
            yield words, hashes.astype(np.int64), np.array(starts)
            words, starts = [], []


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word occurs: ``word`` (hash), ``class`` and ``n``; ends of texts count as a word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for words, hashes, _ in token_streams(text_bytes(batch.column(0))):
                distinct, first, n = np.unique(hashes, return_index=True, return_counts=True)
                parts.append((distinct, np.array([word_class(words[i]) for i in first], np.int32), n))
            if parts:
                hashes, classes, n = (np.concatenate(x) for x in zip(*parts, strict=True))
                distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
                yield pa.record_batch([pa.array(distinct), pa.array(classes[first]),
                                       pa.array(np.bincount(inverse, weights=n).astype(np.int64))], names=["word", "class", "n"])

    counts = docs.select(text_col).mapInArrow(count, "word bigint, class int, n bigint")
    return counts.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


@dataclass
class CommonWords:
    """The most frequent words, sorted by hash, with counts and target numbers; totals of all words."""

    words: np.ndarray
    counts: np.ndarray
    targets: np.ndarray
    tokens: int
    distinct: int
    class_sizes: np.ndarray  # per class of rarer words: tokens + distinct words + 1

    def find(self, words: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token's word in the table (-1 if absent), and its target."""
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        place[self.words[place] != hashes] = -1
        targets = self.targets[place]
        absent = np.flatnonzero(place < 0)
        targets[absent] = [word_class(words[i]) for i in absent]
        return place, targets

    @property
    def start(self) -> int:
        """The context at the start of a text: the end of one before."""
        return int(self.targets[np.searchsorted(self.words, END)])


def common_words(counts: DataFrame) -> CommonWords:
    """Collect the most frequent words, at most ``COMMON``; everything else about the counts stays in Spark.

    The least count that a word needs is read off a histogram of the counts, so no task sorts all words.
    """
    totals = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    sizes = np.ones(CLASSES)
    for row in totals:
        sizes[row["class"]] += row.n + row.v
    # Ends of texts come first: they are the context at the start of a text.
    step = F.floor(F.log2("n") * COUNT_STEPS)
    least, held = 1 << 62, 0
    for row in sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("v"), F.min("n").alias("n")).collect(), reverse=True):
        held += row.v
        if held >= COMMON:
            break
        least = row.n
    top = counts.where((F.col("n") >= least) | (F.col("word") == END)).toPandas()
    top = top.assign(inner=top["word"] != END).sort_values(["inner", "n", "word"], ascending=[True, False, True], ignore_index=True)[["word", "class", "n"]]
    if not len(top) or top["word"][0] != END:
        top.loc[-1] = [END, 0, 0]
        top = top.sort_index()
    head = top.iloc[:TARGETS - CLASSES]
    np.subtract.at(sizes, head["class"].to_numpy(int), head["n"].to_numpy() + (head["n"].to_numpy() > 0))
    targets = np.where(np.arange(len(top)) < len(head), np.arange(len(top)) + CLASSES, top["class"]).astype(np.int32)
    order = np.argsort(top["word"].to_numpy(np.int64))
    return CommonWords(top["word"].to_numpy(np.int64)[order], top["n"].to_numpy(np.int64)[order], targets[order],
                       sum(r.n for r in totals), sum(r.v for r in totals), sizes)


def contexts_of(targets: np.ndarray, start: int) -> np.ndarray:
    """For each token the last frequent word before it; ``start`` for the first tokens."""
    places = np.maximum.accumulate(np.where(targets >= CLASSES, np.arange(1, len(targets) + 1), 0))
    return np.concatenate([[start], targets])[np.concatenate([[0], places[:-1]])]


def pair_counts(docs: DataFrame, common, text_col: str = "text") -> DataFrame:
    """How often each target follows each context: one row of packed counts per block of contexts."""
    blocks = TARGETS // CONTEXTS_PER_BLOCK

    def pack(counts: np.ndarray, block: int) -> bytes:
        part = counts[block * CONTEXTS_PER_BLOCK:(block + 1) * CONTEXTS_PER_BLOCK].ravel()
        seen = np.flatnonzero(part).astype(np.uint32)
        return zlib.compress(np.concatenate([np.diff(seen, prepend=np.uint32(0)), part[seen].astype(np.uint32)]).tobytes(), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = common.value, np.zeros((TARGETS, TARGETS), np.uint32)
        for batch in batches:
            for words, hashes, _ in token_streams(text_bytes(batch.column(0))):
                _, targets = table.find(words, hashes)
                pairs, n = np.unique(contexts_of(targets, table.start).astype(np.int64) * TARGETS + targets, return_counts=True)
                counts.ravel()[pairs] += n.astype(np.uint32)
        used = [b for b in range(blocks) if counts[b * CONTEXTS_PER_BLOCK:(b + 1) * CONTEXTS_PER_BLOCK].any()]
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array([pack(counts, b) for b in used], pa.binary())], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen, n = np.frombuffer(zlib.decompress(packed), np.uint32).reshape(2, -1)
                total = sums.setdefault(block, np.zeros(CONTEXTS_PER_BLOCK * TARGETS, np.int64))
                total[np.cumsum(seen, dtype=np.int64)] += n
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([zlib.compress(s.tobytes(), 1) for s in sums.values()], pa.binary())],
                              names=["block", "counts"])

    schema = "block int, counts binary"
    return docs.select(text_col).mapInArrow(count, schema).repartition(blocks, "block").mapInArrow(add, schema)


@dataclass
class LogBilinear:
    """Vectors of contexts and targets, and the targets' biases."""

    contexts: np.ndarray
    targets: np.ndarray
    biases: np.ndarray

    def log10_table(self) -> np.ndarray:
        """log10 P(target | context) for all pairs, normalised over the targets, from batched products."""
        table = np.empty((TARGETS, TARGETS), np.float32)
        for at in range(0, TARGETS, 256):
            scores = self.contexts[at:at + 256] @ self.targets.T + self.biases
            scores -= scores.max(axis=1, keepdims=True)
            table[at:at + 256] = (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)
        return table


def train(counts: np.ndarray, epochs: int = EPOCHS) -> LogBilinear:
    """Fit the vectors to pair counts by noise-contrastive estimation, with Adam steps over blocks of contexts."""
    random = np.random.default_rng(10)
    unigram = (counts.sum(axis=0) + 0.5).astype(np.float64)
    noise = (unigram / unigram.sum()).astype(np.float32)
    model = LogBilinear(*[random.normal(0, 0.1, (TARGETS, WIDTH)).astype(np.float32) for _ in range(2)], np.log(noise))
    parts = [model.contexts, model.targets, model.biases]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    offset, step = np.log(NOISE * noise), 0
    seen = counts.sum(axis=1)
    blocks = np.array_split(np.argsort(-seen, kind="stable")[:int((seen > 0).sum())], TARGETS // 128)
    for epoch in range(epochs):
        for block in random.permutation(len(blocks)):
            rows = blocks[block]
            if not len(rows):
                continue
            step += 1
            vectors, data = model.contexts[rows], counts[rows]
            total = data.sum(axis=1, keepdims=True)
            real = 1 / (1 + np.exp(np.clip(offset - vectors @ model.targets.T - model.biases, -30, 30)))
            # Frequent contexts count more, though not in full proportion, so that rare ones are learnt as well.
            pull = (data * (1 - real) - NOISE * total * noise * real) / np.sqrt(total) / np.sqrt(total.mean())
            slopes = [pull @ model.targets - 1e-3 * vectors, pull.T @ vectors - 1e-3 * model.targets, pull.sum(axis=0)]
            rate = RATE * (1 - epoch / epochs) + 1e-3
            for part, (first, second), slope, at in zip(parts, moments, slopes, (rows, slice(None), slice(None)), strict=True):
                first[at] = 0.9 * first[at] + 0.1 * slope
                second[at] = 0.99 * second[at] + 0.01 * slope**2
                part[at] += rate * first[at] / (np.sqrt(second[at]) + 1e-6)
    return model


def fit_model(pairs: DataFrame) -> tuple[LogBilinear, np.ndarray]:
    """Train in one task on the pair counts, whose size is fixed; also returns how often each class follows each context."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((TARGETS // CONTEXTS_PER_BLOCK, CONTEXTS_PER_BLOCK * TARGETS), np.float32)
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts[block] = np.frombuffer(zlib.decompress(packed), np.int64)
        counts = counts.reshape(TARGETS, TARGETS)
        model = train(counts)
        parts = (model.contexts, model.targets, model.biases, np.ascontiguousarray(counts[:, :CLASSES]))
        yield pa.record_batch([pa.array([p.tobytes()], pa.binary()) for p in parts], names=["c", "t", "b", "classes"])

    row = pairs.repartition(1).mapInArrow(fit, "c binary, t binary, b binary, classes binary").first()
    c, t, b, classes = (np.frombuffer(bytes(x), np.float32) for x in row)
    return LogBilinear(c.reshape(TARGETS, WIDTH), t.reshape(TARGETS, WIDTH), b), classes.reshape(TARGETS, CLASSES)


@dataclass
class RareWords:
    """Vectors and biases of the rarer words among the common ones, and log-sums that make their shares of a class add up to one."""

    contexts: np.ndarray
    words: np.ndarray
    biases: np.ndarray
    log_sums: np.ndarray  # by class and context

    def log10_lift(self, contexts: np.ndarray, targets: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How much likelier than its share of its class each token is in its context; 0 for frequent words."""
        lift = np.zeros(len(place))
        rare = np.flatnonzero(targets < CLASSES)
        lift[rare] = -self.log_sums[targets[rare], contexts[rare]]
        rare = rare[place[rare] >= 0]
        lift[rare] += np.minimum(np.einsum("ij,ij->i", self.contexts[contexts[rare]], self.words[place[rare]]) + self.biases[place[rare]], MOST_LIFT)
        return lift / np.log(10)


def fit_class(contexts: np.ndarray, seen: np.ndarray, sums: np.ndarray, n: np.ndarray, size: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors and biases of one class's words, and the log-sums over its words for every context.

    ``seen`` tells how often the class follows each context, ``sums`` has the summed context vectors of each word, which
    occurs ``n`` times.  Each word takes one Newton step of the estimation against noise that follows the class; the
    penalty keeps words seen a few times close to their plain share.  Biases preserve the words' overall shares.
    """
    weight = seen / seen.sum()
    middle = weight @ contexts
    spread, axes = np.linalg.eigh((contexts - middle).T * weight @ (contexts - middle))
    words = ((sums / n[:, None] - middle) @ axes / (np.maximum(spread, 0) + RARE_PENALTY / n[:, None])) @ axes.T
    biases, shares = np.empty(len(n), np.float32), (n + 1) / size
    total = np.full(len(contexts), max(1 - shares.sum(), 0.0))
    for at in range(0, len(n), 256):
        scores = contexts @ words[at:at + 256].T.astype(np.float32)
        top = scores.max(axis=0)
        biases[at:at + 256] = -top - np.log(weight @ np.exp(scores - top) + 1e-30)
        total += np.exp(np.minimum(scores + biases[at:at + 256], MOST_LIFT)) @ shares[at:at + 256]
    return words.astype(np.float32), biases, np.log(total).astype(np.float32)


def fit_rare_words(docs: DataFrame, common, model: LogBilinear, classes: np.ndarray, text_col: str = "text") -> RareWords:
    """Give the rarer words among the common ones a vector each, one class of words at a time."""
    left, sizes, _ = np.linalg.svd(model.contexts, full_matrices=False)
    vectors = np.ascontiguousarray((left * sizes)[:, :RARE_WIDTH])
    shared = docs.sparkSession.sparkContext.broadcast((vectors, classes))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, (vectors, _) = common.value, shared.value
        sums = np.zeros((len(table.words), RARE_WIDTH), np.float32)
        for batch in batches:
            for words, hashes, _ in token_streams(text_bytes(batch.column(0))):
                place, targets = table.find(words, hashes)
                rare = np.flatnonzero((targets < CLASSES) & (place >= 0))
                if len(rare):
                    contexts = contexts_of(targets, table.start)
                    rare = rare[np.argsort(place[rare], kind="stable")]
                    new = np.flatnonzero(np.diff(place[rare], prepend=-1))
                    sums[place[rare[new]]] += np.add.reduceat(vectors[contexts[rare]], new)
        used = np.flatnonzero(sums.any(axis=1))
        groups = [(c, used[table.targets[used] == c]) for c in np.unique(table.targets[used])]
        yield pa.record_batch([pa.array([c for c, _ in groups], pa.int32()), pa.array([g.astype(np.int32).tobytes() for _, g in groups], pa.binary()),
                               pa.array([sums[g].tobytes() for _, g in groups], pa.binary())], names=["class", "places", "sums"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, (vectors, classes) = common.value, shared.value
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, used, part in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                places = np.flatnonzero(table.targets == number)
                total = sums.setdefault(number, np.zeros((len(places), RARE_WIDTH)))
                total[np.searchsorted(places, np.frombuffer(used, np.int32))] += np.frombuffer(part, np.float32).reshape(-1, RARE_WIDTH)
        for number, total in sums.items():
            fitted = fit_class(vectors, classes[:, number], total, table.counts[table.targets == number], table.class_sizes[number])
            yield pa.record_batch([pa.array([number], pa.int32()), *[pa.array([p.tobytes()], pa.binary()) for p in fitted]], names=["class", "words", "biases", "log_sums"])

    table = common.value
    rare = RareWords(vectors, np.zeros((len(table.words), RARE_WIDTH), np.float32), np.zeros(len(table.words), np.float32), np.zeros((CLASSES, TARGETS), np.float32))
    gathered = docs.select(text_col).mapInArrow(gather, "class int, places binary, sums binary").repartition(CLASSES, "class")
    for row in gathered.mapInArrow(fit, "class int, words binary, biases binary, log_sums binary").collect():
        places = table.targets == row["class"]
        rare.words[places] = np.frombuffer(row.words, np.float32).reshape(-1, RARE_WIDTH)
        rare.biases[places] = np.frombuffer(row.biases, np.float32)
        rare.log_sums[row["class"]] = np.frombuffer(row.log_sums, np.float32)
    return rare


@lru_cache(maxsize=1)
def _table_of(contexts: bytes, targets: bytes, biases: bytes) -> np.ndarray:
    """The probability table, computed once per worker process."""
    c, t, b = (np.frombuffer(x, np.float32) for x in (contexts, targets, biases))
    return LogBilinear(c.reshape(TARGETS, WIDTH), t.reshape(TARGETS, WIDTH), b).log10_table()


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model learnt from the rows where ``training`` holds.

    Columns: the id column, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability under
    add-one smoothed word counts) and ``score`` (under the model).  Null texts
    count as empty: one token, the end.  Repeated rows are scored each.
    """
    spark = docs.sparkSession
    learnt = docs.where(training)
    counts = stored(count_words(learnt, text_col), "word-counts")
    table = common_words(counts)
    common = spark.sparkContext.broadcast(table)
    model, classes = fit_model(pair_counts(learnt, common, text_col))
    rare_words = spark.sparkContext.broadcast(fit_rare_words(learnt, common, model, classes, text_col))
    packed = spark.sparkContext.broadcast((model.contexts.tobytes(), model.targets.tobytes(), model.biases.tobytes()))
    size = table.tokens + table.distinct + 1
    names = ["key", "doc", "word", "class", "n", "n_tokens", "n_known", "base", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, log10, key = common.value, _table_of(*packed.value), task_number() << 36
        shares = np.where(table.targets < CLASSES, np.log10((table.counts + 1) / table.class_sizes[np.minimum(table.targets, CLASSES - 1)]), 0)
        bases = np.log10((table.counts + 1) / size)
        for batch in batches:
            done = 0
            for words, hashes, starts in token_streams(text_bytes(batch.column(1))):
                place, targets = table.find(words, hashes)
                known, contexts = place >= 0, contexts_of(targets, table.start)
                sums = [np.add.reduceat(x, starts) for x in (
                    np.ones(len(place), np.int64), (known & (table.counts[place] > 0)).astype(np.int64), np.where(known, bases[place], 0.0),
                    log10[contexts, targets] + rare_words.value.log10_lift(contexts, targets, place) + np.where(known, shares[place], 0.0))]
                texts, ids = len(starts), batch.column(0).slice(done, len(starts))
                keys = key + np.arange(texts)
                # The sums of common words go under a number that is no word's hash, the other words one by one.
                yield pa.record_batch([pa.array(keys), ids, pa.array(-1 - keys), pa.array(np.zeros(texts, np.int32)), pa.array(np.zeros(texts, np.int64)),
                                       *map(pa.array, sums)], names=names)
                rare = np.flatnonzero(~known)
                text = np.searchsorted(starts, rare, side="right") - 1
                order = np.lexsort((hashes[rare], text))
                rare, text = rare[order], text[order]
                new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[rare][1:] != hashes[rare][:-1])])) if len(rare) else rare
                n = np.diff(np.append(new, len(rare)))
                zeros, none = pa.array(np.zeros(len(new), np.int64)), pa.array(np.zeros(len(new)))
                yield pa.record_batch([pa.array(keys[text[new]]), ids.take(pa.array(text[new])), pa.array(hashes[rare[new]]),
                                       pa.array(targets[rare[new]].astype(np.int32)), pa.array(n), zeros, zeros, none, none], names=names)
                key, done = key + texts, done + texts

    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("doc", docs.schema[id_col].dataType), T.StructField("word", T.LongType()),
                           T.StructField("class", T.IntegerType()), T.StructField("n", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("n_known", T.LongType()), T.StructField("base", T.DoubleType()), T.StructField("score", T.DoubleType())])
    seen = F.coalesce(F.col("seen"), F.lit(0))
    class_size = F.element_at(F.array(*[F.lit(float(s)) for s in table.class_sizes]), F.col("class") + 1)
    parts = docs.select(id_col, text_col).mapInArrow(score, schema)
    return (parts.join(counts.select("word", F.col("n").alias("seen")), "word", "left").groupBy("key", "doc")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.when(seen > 0, F.col("n")).otherwise(0)).alias("n_known"),
                 F.sum(F.col("base") + F.col("n") * F.log10((seen + 1) / size)).alias("base_score"),
                 F.sum(F.col("score") + F.col("n") * F.log10((seen + 1) / class_size)).alias("score"))
            .select(F.col("doc").alias(id_col), "n_tokens", "n_known", F.lit(table.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"))
