"""Exact deduplication of a growing folder of documents by a stream with keyed state.

The stream keeps one state row per text digest and never expires it: how many
documents had the text, and which one comes first by doc_id with the place of its
text (file and row).  The state lies on disk, in RocksDB, and survives restarts
with the stream's checkpoint, so each file is read into it once.

Equal digests are only a hint.  Every document whose digest another one holds is
compared in full with the text at the remembered place; should different texts
share a digest, their documents are grouped by the texts themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.texts import shared_folder

#: Copies of one text that are compared with it in one task's share of the join.
COPIES_PER_SLICE = 5000
#: State on disk; without allocation ahead, many small stores take no more disk than their rows need.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def one_space(text: Column) -> Column:
    """The text with every run of blanks and line ends as one space; NULL reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _marked(docs: DataFrame, normal: Callable[[Column], Column], digest: Callable[[Column], Column]) -> DataFrame:
    """text, digest and entry: what orders and finds a document.  Without doc_id it comes after all that have one."""
    entry = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(normal(F.col("text")).alias("text"), entry.alias("entry")).withColumn("digest", digest(F.col("text")))


def remember_texts(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    normal: Callable[[Column], Column] = one_space,
    digest: Callable[[Column], Column] = sha256,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at `path` that are new since the last call into the state; return it: digest, first, n_copies.

    `checkpoint` is a folder that driver and executors share.  The number of
    state partitions is that of the session's shuffle partitions at the first
    call.  `files_per_batch` splits a large backlog into several batches.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    seen = _marked(reader.parquet(path), normal, digest).groupBy("digest").agg(F.min("entry").alias("first"), F.count("*").alias("n_copies"))
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        seen.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
        state = spark.read.format("statestore").load(checkpoint)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    first, n_copies = (F.col("value")[name] for name in state.schema["value"].dataType.names)
    return state.select(F.col("key.digest").alias("digest"), first.alias("first"), n_copies.alias("n_copies"))


def find_copies(
    spark: SparkSession,
    path: str,
    state: DataFrame,
    normal: Callable[[Column], Column] = one_space,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Every document at `path` and the copy of its text that stays: doc_id, keep_id, group_size, kept, digest.

    Of equal texts the one with the smallest doc_id stays; rows without doc_id come
    last, and of rows with one doc_id the first in the files stays.  `state` comes
    from remember_texts with the same `normal` and `digest`; documents that
    landed after it are left out.  An empty table gives no rows.
    """
    folder = f"{shared_folder(spark).rstrip('/')}/copies-{uuid.uuid4().hex}"
    known = _marked(spark.read.parquet(path), normal, digest).join(state, "digest")
    # Only texts that more than one document has are compared.
    known.withColumn("text", F.when(F.col("n_copies") > 1, F.col("text"))).write.parquet(folder)
    known = spark.read.parquet(folder)

    copied = known.where("n_copies > 1")
    slices = F.floor(F.col("n_copies") / COPIES_PER_SLICE) + 1
    firsts = copied.where("entry = first").select("digest", F.col("text").alias("first_text"), F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"))
    copies = copied.where("entry <> first").withColumn("slice", F.pmod(F.xxhash64("entry"), slices))
    unlike = copies.join(firsts, ["digest", "slice"]).where("text <> first_text").select("digest").distinct().checkpoint()

    def result(rows: DataFrame) -> DataFrame:
        return rows.select("entry.doc_id", F.col("first.doc_id").alias("keep_id"), F.col("n_copies").alias("group_size"), (F.col("entry") == F.col("first")).alias("kept"), "digest")

    if unlike.isEmpty():
        return result(known)
    shared = copied.join(unlike, "digest", "left_semi")
    by_text = shared.groupBy("digest", "text").agg(F.min("entry").alias("first"), F.count("*").alias("n_copies"))
    settled = shared.select("digest", "text", "entry").join(by_text, ["digest", "text"])
    return result(known.join(unlike, "digest", "left_anti")).unionByName(result(settled))
