"""I-Match fingerprints: hashes of a document's telling terms under randomised lexicons.

Terms that occur in too many or too few documents say little about which document
a text is, so only those within a band of inverse document frequency make up
the lexicon.  A fingerprint has a hash for each of several random subsets of the
lexicon: the hash of the document's distinct terms in it, in sorted order.  An edit
changes the hashes of the subsets that its terms fall in and leaves the others,
so the share of equal hashes tells how alike two documents are.  Subsets come in
several sizes, because a long document needs smaller ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.texts import in_pieces, mix, utf8

#: Subsets of each size; hexadecimal digits of a subset's hash.
SUBSETS, DIGITS = 32, 3
#: One in so many lexicon terms belongs to a subset of each size.
SIZES = (32, 128, 512, 2048)
#: Distinct terms that a task counts before it sends its counts.
COUNTED = 500_000


def _terms(text: bytes) -> set[bytes]:
    return set(text.lower().split())


def build_lexicon(docs: DataFrame, least_idf: float = math.log(10), most_idf: float = math.log(1000), text_column: str = "text") -> np.ndarray:
    """Sorted hashes of all terms whose idf, log(documents / documents with the term), lies in the band.

    Terms are words parted by ASCII white space, A-Z read as a-z; every document
    counts.  A document of m distinct terms adds m to the sum of all document
    frequencies, so no more than exp(most_idf) times the mean of m terms can be
    in the lexicon: its size does not grow with the number of documents.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, seen), np.uint64, len(seen))
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.fromiter(seen.values(), np.int64, len(seen)))], ["term", "n"])

        for batch in in_pieces(batches, "text"):
            for text in utf8(batch["text"]):
                seen.update(_terms(text))
            if len(seen) > COUNTED:
                yield counted()
                seen = Counter()
        yield counted()

    documents = docs.count()
    frequency = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    band = frequency.where(F.log(F.lit(documents) / F.col("n")).between(least_idf, most_idf))
    return np.sort(np.array([row["term"] for row in band.select("term").toLocalIterator()], np.int64).view(np.uint64))


def fingerprint(text: bytes, lexicon: np.ndarray) -> str:
    """Hexadecimal hashes of each subset, larger subsets first; zeros where the text has no term of the subset.

    A text without any lexicon term is fingerprinted by all its terms.
    """
    terms = _terms(text)
    hashes = np.sort(np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms)))
    if len(lexicon):
        at = np.searchsorted(lexicon, hashes)
        known = lexicon[np.minimum(at, len(lexicon) - 1)] == hashes
        hashes = hashes[known] if known.any() else hashes
    out = np.zeros((len(SIZES), SUBSETS), np.uint64)
    for row, size in enumerate(SIZES):
        drawn = mix(hashes + np.uint64(row + 1))
        subset = (drawn % np.uint64(size)).astype(np.int64)
        inside = subset < SUBSETS
        np.add.at(out[row], subset[inside], mix(drawn[inside]))
    hashed = np.where(out == 0, 0, 1 + mix(out) % np.uint64(16**DIGITS - 1))
    return "".join(map(f"%0{DIGITS}x".__mod__, hashed.ravel().tolist()))


def add_fingerprints(docs: DataFrame, lexicon: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """docs without its text columns, and the fingerprint of each: `columns` maps a text column to its fingerprint's name.

    NULL reads as empty, whose fingerprint is all zeros; equal texts have equal
    fingerprints.  A column of docs that has a fingerprint's name is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(lexicon)
    kept = [name for name in docs.columns if name not in columns and name not in columns.values()]

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [pa.array([fingerprint(text, held.value) for text in utf8(batch[name])], pa.string()) for name in columns]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *marks], [*kept, *columns.values()])

    schema = [f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in kept] + [f"`{name}` string" for name in columns.values()]
    return docs.select(*kept, *columns).mapInArrow(mark, ", ".join(schema))


def likeness(one: Sequence[str], other: Sequence[str]) -> np.ndarray:
    """Share of equal hashes, 0 to 1, of each pair of fingerprints, over the subsets that either document has terms in.

    Those subsets count of which both documents leave a third empty, for they hold
    about a term each; the largest such ones.  Equal fingerprints are alike even if empty.
    """
    a, b = (np.array(marks, f"S{len(SIZES) * SUBSETS * DIGITS}").view(f"S{DIGITS}").reshape(-1, len(SIZES), SUBSETS) for marks in (one, other))
    empty = b"0" * DIGITS
    free = np.minimum((a == empty).sum(axis=2), (b == empty).sum(axis=2)) * 3 >= SUBSETS
    free[:, -1] = True
    size = free.argmax(axis=1)
    a, b = a[np.arange(len(a)), size], b[np.arange(len(b)), size]
    used = ((a != empty) | (b != empty)).sum(axis=1)
    same = ((a != empty) & (a == b)).sum(axis=1)
    return np.where(np.array(one, object) == np.array(other, object), 1.0, same / np.maximum(used, 1))


def add_likeness(marked: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """marked with the likeness of pairs of its fingerprint columns, none of them NULL, under the names that are the keys of `pairs`."""
    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rated = [pa.array(likeness(batch[one].to_pylist(), batch[other].to_pylist())) for one, other in pairs.values()]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *rated], [*kept, *pairs])

    kept = [name for name in marked.columns if name not in pairs]
    schema = [f"`{name}` {marked.schema[name].dataType.simpleString()}" for name in kept] + [f"`{name}` double" for name in pairs]
    return marked.select(kept).mapInArrow(rate, ", ".join(schema))
