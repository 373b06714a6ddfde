"""Prepare a document corpus for training: drop toxic texts and near-duplicates, cut repeated passages, drop benchmark leaks, encode.

run(spark, tables_dir) applies STAGES in order to the folder's documents.  Each
stage's output is written as Parquet in the shared checkpoint folder and read
again, so a lost executor never costs an earlier stage.

Decisions name documents by doc_id.  A row without one is named by its text, so it is
judged like any other and loses to copies that have an id.  Of rows that are equal in
id and text one stays; rows that share an id but not a text share their decisions.
NULL and empty texts are kept unless they are near-duplicates of each other; an
empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.byte_bpe import decode_tokens, encode_texts, read_ranks
from roadcast.llm.decontaminate import find_benchmark_items
from roadcast.llm.queries import TOXIC_FROM, vocabulary_file
from roadcast.llm.repeated_passages import remove_repeated_passages
from roadcast.llm.simhash import near_duplicates
from roadcast.llm.texts import corpus_table, shared_folder
from roadcast.llm.toxicity import fit_examples, score_toxicity


def named(docs: DataFrame) -> DataFrame:
    """The documents with `name`: doc_id, or for a row without one a number beyond usual ids that follows from its text."""
    by_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return docs.withColumn("name", F.coalesce("doc_id", by_text))


def to_judge(docs: DataFrame) -> DataFrame:
    return named(docs).select(F.col("name").alias("doc_id"), "text")


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to a new folder beside the stages' output and read again."""
    folder = f"{shared_folder(rows.sparkSession).rstrip('/')}/corpus-part-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose name is not among the ids in `dropped`.

    The ids are stored first.  Spark then knows how few they are and sends them to the
    texts; else it would shuffle all texts, at the same time as others are being judged.
    """
    names = stored(dropped.select(F.col("doc_id").alias("name")))
    return named(docs).join(names, "name", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit, judged by all labelled examples."""
    examples = fit_examples(docs, corpus_table(spark, tables_dir, "labels"))
    return without(docs, score_toxicity(to_judge(docs), examples).where(F.col("score") >= TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates."""
    others = near_duplicates(to_judge(docs), shingle_words=3, radius=3).where("component < doc_id")
    kept = named(docs).join(others.select(F.col("doc_id").alias("name")), "name", "left_anti")
    return kept.dropDuplicates(["name", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the 50-word passages that earlier ones have; one that loses nothing keeps its exact text, one that loses all goes."""
    cut = remove_repeated_passages(to_judge(docs), passage_words=50).where("size(removed) > 0")
    one_each = cut.select(F.col("doc_id").alias("name"), "kept").dropDuplicates(["name"])
    changed = named(docs).join(one_each, "name", "left").withColumn("text", F.coalesce("kept", "text"))
    return changed.where("kept IS NULL OR kept <> ''").withColumn("n_chars", F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long"))).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without(docs, find_benchmark_items(to_judge(docs), corpus_table(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, token ids, their number and the text that they decode to."""
    ranks = read_ranks(vocabulary_file())
    # In one go, every task would hold a Python process for each of the two steps.
    decoded = decode_tokens(stored(encode_texts(docs, ranks)), ranks)
    return decoded.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded corpus: the last stage's output."""
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
