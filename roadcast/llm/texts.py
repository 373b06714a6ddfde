"""Helpers that the corpus operators share: input tables, text bytes and ragged arrays."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from roadcast.session import checkpoint_dir, configure_session, ship_package
from roadcast.sources.tables import read_parquet_table

#: Rows that Spark hands to a task at a time; texts are long.
ROWS_PER_BATCH = 2000
#: Bytes of text that a task turns into arrays at a time.
PIECE_BYTES = 2_000_000


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, after pinning the session settings and making task code available."""
    configure_session(spark)
    ship_package()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return read_parquet_table(spark, tables_dir, name)


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints that driver and executors share; a new local one if none is set."""
    folder = checkpoint_dir(spark)
    if folder is None:
        folder = tempfile.mkdtemp(prefix="roadcast-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def utf8(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL reads as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def in_pieces(batches: Iterable[pa.RecordBatch], text: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `most` bytes of text; a longer text stays whole, alone."""
    for batch in batches:
        sizes = pc.binary_length(batch[text]).fill_null(0).to_pylist()
        start, total = 0, 0
        for row, size in enumerate(sizes):
            if row > start and total + size > most:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of every run, one run after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The big-endian number in the eight bytes from each place on; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16 - len(data) % 8, np.uint8)])
    out = np.empty(len(padded) - 8, np.uint64)
    for shift in range(8):
        part = np.frombuffer(padded[shift : shift + (len(out) - shift + 7) // 8 * 8].tobytes(), ">u8")
        out[shift::8] = part
    return out[: len(data)]


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value (multiply, shift and xor)."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    return values
