"""Near-duplicates by SimHash: every pair of fingerprints within a few bits, found by exact tiled comparison.

Each distinct fingerprint has a cell: the numbers of bits set in its four
16-bit words.  Two fingerprints within `radius` bits have cells whose numbers
differ by no more than `radius` in sum, so each cell is compared with its
neighbours alone, as numpy tiles of exclusive-ors and bit counts, and every
other pair of tiles is skipped.  A cell returns links that connect what it found
rather than all its pairs.  The number of comparisons still grows with the square
of the distinct fingerprints, at a few hundredths of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.components import smallest_reachable
from roadcast.llm.texts import in_pieces, utf8

HASH_SEED = 42
WORD_BITS = 16
#: Fingerprints on each side of a comparison.
TILE = 1024


def simhash(text: bytes, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles, repeats included.

    A-Z read as a-z and words are parted by ASCII white space.  A text with
    fewer words is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[: max(0, len(words) - shingle_words)].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[start:stop], HASH_SEED) for start, stop in zip(starts, stops)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash_texts(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id and 64-bit `simhash` (as a signed long) of every whole text; NULL reads as empty."""
    def fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            values = np.array([simhash(text, shingle_words) for text in utf8(batch["text"])], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(values)], ["id", "simhash"])

    chosen = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    return chosen.mapInArrow(fingerprints, f"id {chosen.schema['id'].dataType.simpleString()}, simhash long")


class Cell:
    """Fingerprints of one cell and the groups that links within reach have joined."""

    def __init__(self, own: list[np.ndarray], radius: int):
        self.own, self.radius = np.concatenate(own), radius
        self.group = np.arange(len(self.own))
        for _ in self.compare(self.own):
            pass

    def _root(self, at: int) -> int:
        while self.group[at] != at:
            self.group[at] = self.group[self.group[at]]
            at = self.group[at]
        return int(at)

    def compare(self, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links from `others` to this cell; members that share one of them are joined."""
        for start in range(0, len(others), TILE):
            tile = others[start : start + TILE]
            nearest = np.full(len(tile), -1)
            for row in range(0, len(self.own), TILE):
                near = np.bitwise_count(self.own[row : row + TILE, None] ^ tile) <= self.radius
                members, columns = np.nonzero(near)
                if not len(members):
                    continue
                first = near.argmax(axis=0) + row
                nearest = np.where((nearest < 0) & near.any(axis=0), first, nearest)
                joined = np.unique((members + row) * len(self.own) + nearest[columns])
                for a, b in zip((joined // len(self.own)).tolist(), (joined % len(self.own)).tolist()):
                    a, b = self._root(a), self._root(b)
                    self.group[max(a, b)] = min(a, b)
            linked = nearest >= 0
            yield tile[linked], self.own[nearest[linked]]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """A link from each member to the first of its group."""
        roots = np.array([self._root(at) for at in range(len(self.own))], np.int64)
        inner = roots != np.arange(len(roots))
        return self.own[inner], self.own[roots[inner]]


def _compare_cells(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of each cell; a cell's rows follow each other, its own members before its neighbours'."""
    now, members, cell = None, [], None
    for batch in batches:
        cells, guests = batch["cell"].to_numpy(), batch["guest"].to_numpy(zero_copy_only=False)
        values = batch["simhash"].to_numpy().view(np.uint64)
        turns = np.flatnonzero((cells[1:] != cells[:-1]) | (guests[1:] != guests[:-1])) + 1
        for start, stop in zip([0, *turns.tolist()], [*turns.tolist(), len(cells)]):
            if start == stop:
                continue
            if cells[start] != now:
                if members:
                    yield (cell or Cell(members, radius)).links()
                now, members, cell = cells[start], [], None
            if not guests[start]:
                members.append(values[start:stop])
            elif members:
                cell = cell or Cell(members, radius)
                yield from cell.compare(values[start:stop])
    if members:
        yield (cell or Cell(members, radius)).links()


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct `simhash` values within `radius` bits of each other.

    Every such pair is connected by the links returned, directly or by way of
    others within reach; no link joins values farther apart than a chain of
    such pairs.
    """
    base = 2 * WORD_BITS + 1
    words = [F.bit_count(F.shiftrightunsigned("simhash", at).bitwiseAND(F.lit(2**WORD_BITS - 1))) for at in range(0, 64, WORD_BITS)]
    cell = sum((word * base**place for place, word in enumerate(words)), F.lit(0)).cast("int")
    steps = [sum(step * base**place for place, step in enumerate(move)) for move in product(range(-radius, radius + 1), repeat=len(words)) if sum(map(abs, move)) <= radius]
    spread_out = fingerprints.select("simhash", cell.alias("own")).select("simhash", F.explode(F.array(*(F.lit(step) for step in sorted(steps) if step >= 0))).alias("step"), "own")
    # A cell's own members come before its neighbours' in each task.
    dealt = spread_out.select((F.col("own") + F.col("step")).alias("cell"), (F.col("step") != 0).alias("guest"), "simhash").repartition("cell").sortWithinPartitions("cell", "guest")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in _compare_cells(batches, radius):
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, `simhash` and `component` of every row of docs.

    component: the smallest id that can be reached over fingerprints at most
    `radius` bits apart, the row's own included.  NULL, empty and blank texts
    share fingerprint zero and are linked like any others.  Rows without an id
    can be linked to but never name a component; repeated rows are kept.
    """
    marked = simhash_texts(docs, shingle_words, id_column, text_column).checkpoint()
    distinct = marked.groupBy("simhash").agg(F.min("id").alias("smallest"))
    roots = smallest_reachable(near_links(distinct, radius)).withColumnRenamed("node", "simhash")
    grouped = distinct.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    named = grouped.join(grouped.groupBy("root").agg(F.min("smallest").alias("component")), "root").select("simhash", "component")
    return marked.join(named, "simhash").select(F.col("id").alias(id_column), "simhash", "component")
