"""The training-data operators over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocorpus.llm.batches import stored, text_hash_bucket, tokenizer_file
from geocorpus.llm.chat_tree import format_conversations, read_conversations
from geocorpus.llm.exact_dedup import dedup_texts
from geocorpus.llm.jaccard_join import jaccard_groups
from geocorpus.llm.language_model import score_texts
from geocorpus.llm.line_dedup import dedup_lines
from geocorpus.llm.mixing import mix_sources
from geocorpus.llm.near_vectors import near_vectors
from geocorpus.llm.packing import pack_documents
from geocorpus.llm.quality import fit_quality, score_quality
from geocorpus.llm.repeats import find_repeats
from geocorpus.llm.token_counts import count_tokens
from geocorpus.llm.url_rules import judge_urls
from geocorpus.llm.whitening import fit_whitening, identity_error, usable_vectors, whiten
from geocorpus.sources.tables import table

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 4096
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


GOOD_SCORE = 0.3


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space, and which of them stays."""
    return dedup_texts(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by word shingles that are three quarters the same."""
    return jaccard_groups(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that many sources share."""
    return dedup_lines(table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels; the others are held out."""
    docs, held_out = table(spark, folder, "documents"), text_hash_bucket("doc_id", 5) == 0
    model = fit_quality(docs, table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings connected by a cosine of 0.93 or more within their label."""
    return near_vectors(table(spark, folder, "embeddings"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them, and under word counts alone."""
    held_out = text_hash_bucket("doc_id", 7) == 2
    scores = score_texts(table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that gives sources their target weights, and at which times of the training run."""
    mixed = mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "positions")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the host and path rules in ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a model's context."""
    counts = count_tokens(table(spark, folder, "documents"), tokenizer_file(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of fixed length."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file(TOKENIZER), SEQUENCE_TOKENS)


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Digests of every conversation and of its learnt texts, read back from the prefix tree of all conversations."""
    read = read_conversations(stored(format_conversations(turns), "chat-tree"))
    learnt = F.array_join("learnt", "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length(learnt).cast("bigint").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")


def whitened_components(vectors: DataFrame) -> DataFrame:
    """The leading whitened components of whole-numbered vectors, one row each, with the figures of the fit.

    ``deviation`` is a vector's squared distance from the mean times the squared number of vectors; it is
    null where that exceeds 64 bits.
    """
    usable = stored(usable_vectors(vectors.select("vec_id", "embedding")), "usable-vectors")
    fitted = fit_whitening(usable)
    whitened = stored(whiten(usable, fitted), "whitened-vectors")
    sums = F.array(*map(F.lit, fitted.sums)).cast("array<bigint>")
    apart = F.zip_with("embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fitted.count).cast("bigint")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]).cast("array<double>")
    rows = whitened.select("vec_id", deviation.alias("deviation"), F.posexplode(F.arrays_zip(F.col("whitened").alias("whitened"), shares.alias("explained"))).alias("place", "part"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"), "deviation",
                       F.col("part.whitened").alias("whitened"), F.col("part.explained").alias("explained"), F.lit(identity_error(whitened)).alias("identity_error"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the one with most periods, and digests of all runs and of the text without repeats.

    Ratios of length and period are compared as doubles, which tells all of them apart in texts of up to 90 million words.
    """
    found = find_repeats(docs)
    ranked = F.transform("runs", lambda run: F.struct(-(run["length"] / run["period"]), run["start"], run["period"], run["length"]))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    best = found.withColumn("most", F.array_min(ranked))
    return best.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
                       F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
                       F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
