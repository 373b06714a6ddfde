"""Ranked lexical search: the best documents for each of a set of items, found by scanning the texts.

An Aho-Corasick automaton holds every item's terms, each between two blanks.  Run
over a text whose letters are lower-cased and whose other ASCII characters are
blanks, it finds whole terms alone and counts them, so no index of the documents is
built or kept.  A first scan counts in how many documents each term occurs, a second
one scores: the automaton's terms lead to the items that have them, and every task
keeps only the best documents of each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.texts import in_pieces, spread, utf8

#: Letters, digits and everything that is not ASCII make terms.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What each byte of a text becomes: its lower-case letter, itself or a blank.
FOLDED = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).translate(bytes.maketrans(UPPER.encode(), LOWER.encode()))
#: Bytes of item terms in one automaton; more items are searched in several scans.
AUTOMATON_BYTES = 32_000_000
#: Scores that a task holds at a time.
SCORES_AT_ONCE = 2_000_000
#: Groups that each item's documents are ranked in before the final ranking.
RANK_GROUPS = 32


class Automaton:
    """Finds terms by number; tasks build it from the broadcast terms."""

    def __init__(self, terms: list[bytes]):
        import ahocorasick

        self.found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, term in enumerate(terms):
            self.found.add_word(f" {term.decode('latin-1')} ", number)
        self.found.make_automaton()

    def count(self, text: bytes) -> tuple[int, Counter]:
        """How many terms a text has, repeats included, and how often each of the automaton's occurs."""
        text = b" " + text.translate(FOLDED) + b" "
        inside = np.frombuffer(text, np.uint8) != 32
        n_terms = int(np.count_nonzero(inside[1:] > inside[:-1]))
        return n_terms, Counter(map(itemgetter(1), self.found.iter(text.decode("latin-1")))) if n_terms else Counter()


def item_terms(items: DataFrame) -> DataFrame:
    """item_id and term, each once; rows with one item_id are one item."""
    terms = F.array_distinct(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), 0))
    return items.select("item_id", F.explode(terms).alias("term")).distinct()


def count_documents(docs: DataFrame, terms) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each broadcast term the documents that have it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(terms.value)
        having, filled, total = np.zeros(len(terms.value), np.int64), 0, 0
        for batch in batches:
            for text in utf8(batch["text"]):
                n_terms, counts = automaton.count(text)
                filled, total = filled + (n_terms > 0), total + n_terms
                having[list(counts)] += 1
        seen = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *seen], pa.int64()), pa.array([filled, total, *having[seen]], pa.int64())], ["term", "n"])

    counts = dict(docs.select("text").mapInArrow(scan, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(number, 0) for number in range(len(terms.value))], np.int64)


class Best:
    """The k best documents of each item so far: highest score, then smallest doc_id, those without one last."""

    def __init__(self, n_items: int, k: int):
        self.k, self.least = k, np.ones(n_items)
        self.kept = [np.empty(0, np.int64), np.empty(0), np.empty(0, bool), np.empty(0, np.int64)]

    def add(self, scores: np.ndarray, unnamed: np.ndarray, ids: np.ndarray) -> None:
        """scores: a row for each document, a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        item, score, last, doc = (np.concatenate(both) for both in zip(self.kept, (item, scores[row, item], unnamed[row], ids[row])))
        order = np.lexsort((doc, last, -score, item))
        starts = np.searchsorted(item[order], np.arange(len(self.least)))
        order = order[np.arange(len(order)) - starts[item[order]] < self.k]
        self.kept = [item[order], score[order], last[order], doc[order]]
        full = np.searchsorted(self.kept[0], np.arange(len(self.least)), "right") - 1
        has_k = np.bincount(self.kept[0], minlength=len(self.least)) == self.k
        self.least[has_k] = self.kept[1][full[has_k]]


def best_documents(docs: DataFrame, terms, owners, k: int) -> DataFrame:
    """item (its number), doc_id and score of each task's k best documents for each item.

    owners: broadcast numbers of the items that have each term, as starts and items.
    """
    filled, total, having = count_documents(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(terms.value)
        starts, items = owners.value
        n_items = int(items.max()) + 1
        rows_at_once = max(1, SCORES_AT_ONCE // n_items)
        best = Best(n_items, k)
        for batch in in_pieces(batches, "text"):
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                rows, found, times, spans = [], [], [], []
                for row, text in enumerate(utf8(part["text"])):
                    n_terms, counts = automaton.count(text)
                    rows += [row] * len(counts)
                    found += counts.keys()
                    times += counts.values()
                    spans += [50 + 50 * n_terms * filled // max(total, 1)] * len(counts)
                term, tf = np.array(found, np.int64), np.array(times, np.int64)
                points = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * np.array(spans, np.int64)))
                sizes = starts[term + 1] - starts[term]
                cells = np.repeat(np.array(rows, np.int64) * n_items, sizes) + items[spread(starts[term], sizes)]
                # Sums of whole numbers below 2 ** 53 are exact in doubles.
                scores = np.bincount(cells, np.repeat(points, sizes).astype(np.float64), part.num_rows * n_items)
                ids = part["doc_id"].cast(pa.int64())
                best.add(scores.reshape(part.num_rows, n_items), ids.is_null().to_numpy(False), ids.fill_null(0).to_numpy(False))
        item, points, last, doc = best.kept
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, mask=last), pa.array(points.astype(np.int64))], ["item", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "item long, doc_id long, score long")


def search_items(docs: DataFrame, items: DataFrame, k: int = 50, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """The k highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    docs: doc_id (whole number) and text; items: item_id and text.  Documents that
    share no telling term with an item are not ranked for it; equal scores are
    ranked by doc_id, rows without one last.  NULL texts have no terms; repeated
    documents are ranked each, rows with one item_id (NULL too) are one item.
    Items are searched in groups of about `automaton_bytes` of terms, each read on
    the driver and broadcast alone; one item's terms are never split.
    """
    spark = docs.sparkSession
    pairs = item_terms(items).withColumn("term", F.col("term").cast("binary"))
    size = pairs.agg(F.sum(F.octet_length("term") + 16)).first()[0] or 0
    groups = max(1, math.ceil(size / automaton_bytes))
    found = []
    for group in range(groups):
        own = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow()
        if not own.num_rows:
            continue
        coded = own["term"].combine_chunks().dictionary_encode(), own["item_id"].combine_chunks().dictionary_encode("encode")
        term, item = (column.indices.to_numpy(False).astype(np.int64) for column in coded)
        order = np.argsort(term, kind="stable")
        starts = np.searchsorted(term[order], np.arange(len(coded[0].dictionary) + 1))
        best = best_documents(docs, spark.sparkContext.broadcast(coded[0].dictionary.to_pylist()), spark.sparkContext.broadcast((starts, item[order])), k)
        names = spark.createDataFrame(pa.table({"item": pa.array(range(len(coded[1].dictionary)), pa.int64()), "item_id": coded[1].dictionary}))
        found.append(best.join(names, "item").select("item_id", "doc_id", "score"))
    if not found:
        return items.limit(0).select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    for keys in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(RANK_GROUPS))], ["item_id"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return rows.select("item_id", "rank", "doc_id", "score")
