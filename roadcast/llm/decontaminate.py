"""Benchmark decontamination: find benchmark items inside documents.

Each stretch of a document as long as an item is compared with it by SimHash.
An index over blocks of the fingerprints' bits returns every item within the
radius, and the exact similarity of the word shingles decides.  Only stretches that
hold a shingle of some item are looked at, since others have nothing in common with any.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.shared_windows import window_hashes
from roadcast.llm.texts import in_pieces, mix, utf8

#: The fingerprint is cut into blocks; of two within RADIUS bits, one block at least is within BLOCK_RADIUS.
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 5
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Items that a task holds at a time; more are searched for in turns.
ITEMS_AT_ONCE = 2_000
TABLE_BITS = 20


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and the number of words in each text."""
    words = [text.lower().split() for text in texts]
    counts = np.array([len(own) for own in words], np.int64)
    return np.fromiter((value for own in words for value in map(xxhash.xxh64_intdigest, own)), np.uint64, int(counts.sum())), counts


def _fingerprints(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of each run of shingles, repeats included."""
    bits = np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (ones[ends] - ones[starts]) > (ends - starts)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _similarity(one: Counter, other: Counter) -> float:
    """Shingles in common over all shingles, each weighing as often as it occurs."""
    both = sum((one & other).values())
    return both / (one.total() + other.total() - both)


class ItemIndex:
    """Benchmark items by shingle and by blocks of their fingerprints."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int):
        self.ids, self.sizes, self.shingles, prints, owners = [], [], [], [], {}
        for item_id, text in items:
            words, _ = _words([text.encode()])
            if len(words):
                width = min(shingle_words, len(words))
                own = window_hashes(words, width)
                for shingle in set(own.tolist()):
                    owners.setdefault((width, shingle), []).append(len(self.ids))
                self.ids.append(item_id)
                self.sizes.append(len(words))
                self.shingles.append(Counter(own.tolist()))
                prints.append(_fingerprints(own, np.array([0]), np.array([len(own)]))[0])
        self.owners = owners
        self.prints, self.sizes = np.array(prints, np.uint64), np.array(self.sizes)
        self.known = {}
        for width in sorted({width for width, _ in owners}):
            self.known[width] = np.zeros(1 << TABLE_BITS, bool)
            self.known[width][np.array([shingle for own, shingle in owners if own == width], np.uint64) >> np.uint64(64 - TABLE_BITS)] = True
        # For each block and each value of its bits: the items whose block is near, as packed bits.
        values = np.arange(1 << BLOCK_BITS, dtype=np.uint16)
        blocks = self.prints.view(np.uint16).reshape(-1, BLOCKS)
        self.near = [np.packbits(np.bitwise_count(values[:, None] ^ blocks[:, block]) <= BLOCK_RADIUS, axis=1) for block in range(BLOCKS)]

    def search(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a fingerprint and an item within RADIUS bits."""
        blocks = prints.view(np.uint16).reshape(-1, BLOCKS)
        near = np.bitwise_or.reduce([table[blocks[:, block]] for block, table in enumerate(self.near)])
        rows, items = np.nonzero(np.unpackbits(near, axis=1, count=len(self.ids)))
        within = np.bitwise_count(prints[rows] ^ self.prints[items]) <= RADIUS
        return rows[within], items[within]

    def find(self, words: np.ndarray, hits: dict[int, np.ndarray], least: float) -> Iterator[tuple[int, int, int, float]]:
        """Items found in a document: id, first word, number of words and similarity of the most similar stretch."""
        best: dict[int, tuple[float, int, int]] = {}
        for width, places in hits.items():
            shingles = window_hashes(words, width)
            owned = [(place, self.owners.get((width, int(shingles[place])), ())) for place in places]
            for size in sorted({int(self.sizes[item]) for _, items in owned for item in items}):
                size_hits = np.array([place for place, items in owned if any(self.sizes[item] == size for item in items)])
                starts = np.unique(np.clip(size_hits[:, None] - np.arange(size - width + 1), 0, max(0, len(words) - size)))
                ends = np.minimum(starts + size - width + 1, len(shingles))
                base = starts[0]
                rows, items = self.search(_fingerprints(shingles[base : ends[-1]], starts - base, ends - base))
                for row, item in zip(rows.tolist(), items.tolist()):
                    if self.sizes[item] == size:
                        likeness = _similarity(Counter(shingles[starts[row] : ends[row]].tolist()), self.shingles[item])
                        if likeness >= least and likeness > best.get(item, (0,))[0]:
                            best[item] = (likeness, int(starts[row]), min(size, len(words)))
        for item, (likeness, start, size) in best.items():
            yield self.ids[item], start, size, likeness


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, least_similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Occurrences of benchmark items (item_id, text) in docs: id, item_id, first_word, n_words, similarity.

    One row per document and item: the stretch as long as the item that is most
    like it, the first of equals, if its word shingles reach the similarity.
    Words are parted by ASCII white space, A-Z read as a-z; a document shorter than an
    item is compared whole, an item of fewer words than a shingle is one
    shingle.  NULL and blank texts hold nothing and items without text or
    id are not looked for; repeated rows give repeated results.
    """
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    spark = docs.sparkSession

    def search(held) -> DataFrame:
        def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, names = held.value, ["row", "item_id", "first_word", "n_words", "similarity"]
            for batch in in_pieces(batches, "text"):
                words, counts = _words(utf8(batch["text"]))
                ends = np.cumsum(counts)
                hits: dict[int, dict[int, np.ndarray]] = {}
                for width, known in index.known.items():
                    if len(words) < width:
                        continue
                    places = np.flatnonzero(known[window_hashes(words, width) >> np.uint64(64 - TABLE_BITS)])
                    rows = np.searchsorted(ends, places, side="right")
                    inside = places + width <= ends[rows]
                    for row in np.unique(rows[inside]).tolist():
                        hits.setdefault(row, {})[width] = places[inside & (rows == row)] - (ends[row] - counts[row])
                out = [(row, *item) for row, own in hits.items() for item in index.find(words[ends[row] - counts[row] : ends[row]], own, least_similarity)]
                if out:
                    columns = dict(zip(names, map(list, zip(*out))))
                    ids = batch["id"].take(pa.array(columns.pop("row")))
                    yield pa.RecordBatch.from_arrays([ids, *(pa.array(values, pa.float64() if name == "similarity" else pa.int64()) for name, values in columns.items())], ["id", *names[1:]])

        return chosen.mapInArrow(found, f"id {kind}, item_id long, first_word long, n_words long, similarity double")

    # Items are read in turns of a bounded number, so the benchmark may be of any size.
    turns, block = [], []
    for row in items.orderBy("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == ITEMS_AT_ONCE:
            turns.append(spark.sparkContext.broadcast(ItemIndex(block, shingle_words)))
            block = []
    if block or not turns:
        turns.append(spark.sparkContext.broadcast(ItemIndex(block, shingle_words)))
    found = search(turns[0])
    for held in turns[1:]:
        found = found.unionByName(search(held))
    return found.withColumnRenamed("id", id_column)
