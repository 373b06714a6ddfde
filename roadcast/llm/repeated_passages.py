"""Substring dedup over words: remove passages that an earlier document already has.

Passages are found level by level.  Short windows of words, one sampled from each
stretch as long as the wanted passage, are compared across documents.  Only those
that repeat are extended to twice their length and compared again, until the
length of a passage is reached or no candidate survives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.shared_windows import minimizers, shared_windows, starts_by_id, window_hashes
from roadcast.llm.texts import in_pieces, utf8


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of `size` places lie within `length` of a start, itself included."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts[starts < size], 1)
    np.add.at(edges, np.minimum(starts[starts < size] + length, size), -1)
    return np.cumsum(edges[:-1]) > 0


def _word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _gathered(found: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, row numbers and starts of the windows of several rows."""
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows = np.repeat([row for row, _, _ in found], [len(starts) for _, _, starts in found])
    return np.concatenate([hashes for _, hashes, _ in found]), rows, np.concatenate([starts for _, _, starts in found])


def remove_repeated_passages(docs: DataFrame, passage_words: int = 50, first_words: int = 25, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, n_words, removed (array of first and end word of each removed span) and kept (the other words, joined by one space).

    A word is removed if it lies in a window of `passage_words` words of its
    document whose words also stand, in that order, in a document with a smaller
    id; all windows are judged on the input.  Words are what white space of ASCII
    parts.  ids are longs, each of one document; repeated rows give repeated
    results, and a row without an id is kept whole and removes nothing from others.
    NULL and empty texts have no words.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = chosen.where("id IS NOT NULL")

    def sampled(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = []
        for row, text in enumerate(utf8(batch["text"])):
            words = _word_hashes(text)
            if len(words) >= passage_words:
                hashes = window_hashes(words, length)
                at = minimizers(hashes, passage_words - length + 1)
                found.append((row, hashes[at], at))
        return _gathered(found)

    length = min(first_words, passage_words)
    repeated = shared_windows(known, sampled, smaller_only=length == passage_words)
    while length < passage_words:
        shorter, length = length, min(2 * length, passage_words)
        repeated = shared_windows(known.join(starts_by_id(repeated), "id"), _extended(shorter, length, passage_words), smaller_only=length == passage_words)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            counts, removed, kept = [], [], []
            for text, starts in zip(utf8(batch["text"]), batch["starts"].to_pylist()):
                words = text.split()
                gone = covered(np.array(starts or [], np.int64), passage_words, len(words))
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                counts.append(len(words))
                removed.append(edges.reshape(-1, 2).tolist())
                kept.append(b" ".join([words[at] for at in np.flatnonzero(~gone)] if len(edges) else words))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.list_(pa.list_(pa.int32()))), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "removed", "kept"],
            )

    marked = known.join(starts_by_id(repeated), "id", "left").unionByName(chosen.where("id IS NULL"), allowMissingColumns=True)
    return marked.mapInArrow(cut, "id long, n_words long, removed array<array<int>>, kept string").withColumnRenamed("id", id_column)


def _extended(shorter: int, length: int, passage_words: int):
    """Windows of `length` words that lie around a repeated one of `shorter` words."""
    def windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = []
        for row, (text, starts) in enumerate(zip(utf8(batch["text"]), batch["starts"].to_pylist())):
            words = _word_hashes(text)
            hashes = window_hashes(words, length)
            reach = length - shorter
            near = np.unique(np.array(starts)[:, None] - np.arange(reach + 1))
            near = near[(near >= 0) & (near < len(hashes))]
            found.append((row, hashes[near], near))
        return _gathered(found)

    return windows
