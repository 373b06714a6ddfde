"""Which windows of tokens do documents share?  Found from hashes, with few of them moved.

Of each run of windows only the one with the least hash is sent (a minimizer), so
equal stretches of text send equal windows wherever they stand.  A task compares
what it holds itself and sends each distinct hash once, packed with others of
its range, so that a window found in very many documents costs an entry per batch of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.texts import in_pieces, mix

#: Bytes of text whose windows a task compares with each other before it sends them.
BATCH_BYTES = 8_000_000


def window_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` 64-bit tokens, built from runs of half that length."""
    hashes, reach = mix(tokens), 1
    while reach < length:
        step = min(reach, length - reach)
        hashes = mix(hashes[:-step] * np.uint64(0x9FB21C651E98DF25) + hashes[step:])
        reach += step
    return hashes


def _sliding(values: np.ndarray, width: int, of: Callable) -> np.ndarray:
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = of(values[:-step], values[step:])
        reach += step
    return values


def least_in_reach(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive hashes."""
    return _sliding(hashes, width, np.minimum)


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least hash of some `width` consecutive ones; all positions of a tie."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    least = least_in_reach(hashes, width)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of `parts` near-equal parts each hash belongs to.

    Minimizers have small hashes, so these are mixed again; as they are, most would
    fall into the first few parts.
    """
    return (mix(hashes) >> np.uint64(32)).astype(np.int64) * parts >> 32


def _compared(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window: the smallest id that has its hash, and whether several ids have it."""
    order = np.lexsort((ids, hashes))
    in_order, own = hashes[order], ids[order]
    at = np.flatnonzero(np.concatenate([[True], in_order[1:] != in_order[:-1]]))
    sizes = np.diff(np.append(at, len(order)))
    least, several = np.empty_like(ids), np.empty(len(ids), bool)
    least[order] = np.repeat(own[at], sizes)
    several[order] = np.repeat(own[at] != own[at + sizes - 1], sizes)
    return least, several


def shared_windows(docs: DataFrame, windows: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]], smaller_only: bool) -> DataFrame:
    """Windows that other documents have too, as (id, start); docs has id (long, not NULL) and text.

    windows: the hash of each window to compare in a batch of docs, its row
    and its start.  smaller_only: return a window only where a document with a
    smaller id has it.  Hashes are compared in twice as many ranges as the
    session has shuffle partitions.
    """
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", BATCH_BYTES):
            hashes, rows, starts = windows(batch)
            if not len(hashes):
                continue
            ids = batch["id"].to_numpy()[rows]
            least, several = _compared(hashes, ids)
            # The smallest id speaks for its hash; the others are known to share theirs.
            speaks = ids == least
            part = np.where(speaks, part_of(hashes, parts), ids % parts)
            order = np.argsort(2 * part + ~speaks, kind="stable")
            cuts = np.flatnonzero(np.diff((2 * part + ~speaks)[order])) + 1
            out = [
                (int(part[own[0]]), hashes[own].tobytes() if speaks[own[0]] else b"", ids[own].tobytes(), starts[own].astype(np.int32).tobytes(), np.packbits(several[own]).tobytes())
                for own in np.split(order, cuts)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), [pa.int32(), *[pa.binary()] * 4])], ["part", "hashes", "ids", "starts", "several"])

    def compare(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        known, open_ = [row for row in rows if not row["hashes"]], [row for row in rows if row["hashes"]]

        def joined(rows: list[dict], name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(row[name] for row in rows), kind)

        ids, starts = joined(open_, "ids", np.int64), joined(open_, "starts", np.int32)
        if len(ids):
            least, several = _compared(joined(open_, "hashes", np.uint64), ids)
            if not smaller_only:
                several |= np.concatenate([np.unpackbits(np.frombuffer(row["several"], np.uint8), count=len(row["ids"]) // 8).astype(bool) for row in open_])
            found = ids > least if smaller_only else several
            ids, starts = ids[found], starts[found]
        return pa.table({"id": np.concatenate([joined(known, "ids", np.int64), ids]), "start": np.concatenate([joined(known, "starts", np.int32), starts])})

    sent = docs.mapInArrow(send, "part int, hashes binary, ids binary, starts binary, several binary")
    return sent.groupBy("part").applyInArrow(compare, "id long, start int")


def starts_by_id(windows: DataFrame) -> DataFrame:
    """id and `starts`, all starts of its windows."""
    return windows.groupBy("id").agg(F.collect_list("start").alias("starts"))
