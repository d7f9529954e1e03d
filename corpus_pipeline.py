"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, root) and returns a DataFrame. :func:`run` writes
every stage's result as Parquet to shared storage and reads it again for the
next one, so a lost executor never sends the work back to the start. All stages
but the last return the columns of the documents they get.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import byte_bpe, decontamination, line_templates, near_duplicates, quality, tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.train(docs, tables.read(spark, root, "labels").where(~quality.held_out()), ["n_chars"])
    return quality.with_quality(docs, model, ["n_chars"], "_score").where("_score >= 0.5").drop("_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that earlier documents have too. One that has
    nothing of its own left was a copy and goes."""
    cleaned = line_templates.drop_copies(docs, into="_dropped")
    length = F.when(F.col("_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs).where("not kept").select(F.col("doc_id").alias("_copy_id"))
    copies = tables.small(tables.stored(groups, "copies"), decontamination.BROADCAST_ROWS)
    return docs.join(copies, docs["doc_id"] == copies["_copy_id"], "left_anti")


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, tables.read(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document; ``exact`` says that they decode to its text."""
    vocabulary = byte_bpe.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.with_round_trip(docs, vocabulary, cached_words=80_000)
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("exact"),
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_items),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table below ``root``."""
    docs = tables.read(spark, root, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
