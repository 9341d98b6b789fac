"""Stages of the corpus pipeline: each turns documents into the documents that go on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geocorpus.llm.batches import tokenizer_file
from geocorpus.llm.jaccard_join import jaccard_groups, row_key
from geocorpus.llm.line_dedup import dedup_lines
from geocorpus.llm.mixing import mix_sources, training_order
from geocorpus.llm.packing import pack_documents
from geocorpus.llm.quality import fit_quality, keep_good
from geocorpus.sources.tables import table

MIN_QUALITY = 0.3
TOKENIZER = "word_bpe_49k.json"


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the compression classifier, fitted on the ``labels`` table, rejects."""
    return keep_good(docs, fit_quality(docs, table(spark, folder, "labels")), MIN_QUALITY)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that spread over many sources out of the texts; ``n_chars`` follows the new text.

    Copied documents keep the lines that only their copies have, since the next stage leaves one of them.
    """
    cleaned = dedup_lines(docs, keep_copied_pages=True)
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents connected by similar shingle sets keep the one with the smallest id.

    Rows are told apart by id and text, so a document whose id occurs with another text is judged by its own.
    Identical rows count as one document.
    """
    kept = jaccard_groups(docs).where("kept").select(F.col("row_key").alias("__row_key")).distinct()
    # The join has brought rows with the same key together, so numbering them moves nothing.
    number = F.row_number().over(Window.partitionBy("__row_key").orderBy("__row_key"))
    return (docs.withColumn("__row_key", row_key()).join(kept.hint("merge"), "__row_key")
            .withColumn("__row_number", number).where("__row_number = 1").select(*docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order."""
    return training_order(mix_sources(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack the documents; each row is a piece with its token ids and place.

    Sequences are numbered in the training order in which the previous stage's table was written.
    """
    return pack_documents(docs, tokenizer_file(TOKENIZER), with_ids=True, in_file_order=True)
