"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.byte_bpe import decode_tokens, encode_texts, read_ranks
from roadcast.llm.conversations import format_conversations
from roadcast.llm.decontaminate import find_benchmark_items
from roadcast.llm.exact_dedup import find_copies, remember_texts
from roadcast.llm.histogram_sort import shard_by_bytes
from roadcast.llm.repeated_passages import remove_repeated_passages
from roadcast.llm.simhash import near_duplicates
from roadcast.llm.suffix_dedup import remove_repeated_bytes
from roadcast.llm.term_search import search_items
from roadcast.llm.texts import corpus_table, shared_folder
from roadcast.llm.toxicity import fit_examples, score_toxicity
from roadcast.llm.warc import read_archives, write_archives

SHARDS = 40
TOXIC_FROM = 0.3
VOCABULARY = "byte_bpe_50k.tiktoken"


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 40 with near-equal bytes, and its place there."""
    sharded = shard_by_bytes(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"), SHARDS)
    return sharded.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat text of every logged conversation that no longer one continues."""
    return format_conversations(corpus_table(spark, tables_dir, "conversations"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files in the shared folder, then report what the archives hold."""
    folder = f"{shared_folder(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    files = write_archives(corpus_table(spark, tables_dir, "pages"), folder).checkpoint()
    return read_archives(spark, files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vocabulary_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ranks = read_ranks(vocabulary_file())
    decoded = decode_tokens(encode_texts(corpus_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document and the smallest doc_id that near-duplicates link it to."""
    found = near_duplicates(corpus_table(spark, tables_dir, "documents"), shingle_words=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with their place and similarity."""
    return find_benchmark_items(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest is held out to judge the scores."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    index = fit_examples(docs, corpus_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, index).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages of earlier ones."""
    cut = remove_repeated_passages(corpus_table(spark, tables_dir, "documents"), passage_words=50)
    return cut.select("doc_id", "n_words", _removed(F.col("removed")).alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier ones."""
    cut = remove_repeated_bytes(corpus_table(spark, tables_dir, "documents"), length=50)
    return cut.select(
        "doc_id", "n_bytes", _removed(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and the copy of its text that stays, after a stream has read all documents into its state."""
    corpus_table(spark, tables_dir, "documents")
    # As a pattern, a stream takes a single file as well as a folder.
    path = f"{tables_dir.rstrip('/')}/documents.parquet*"
    state = remember_texts(spark, path, f"{shared_folder(spark).rstrip('/')}/seen-{uuid.uuid4().hex}")
    found = find_copies(spark, path, state)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each benchmark item."""
    return search_items(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"), k=50)


def _removed(spans):
    """Words or bytes in spans of first and end place."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
