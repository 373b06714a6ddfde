"""Ranked lexical search against plain Python, on small made-up rows."""

import math
import re
from collections import Counter

import pytest

from roadcast.llm.term_search import search_items

DOCS = "doc_id long, text string, score int, rank int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(TERM.findall((text or "").translate(FOLD)))


def expected(docs, items, k):
    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    filled, total = sum(1 for _, found in counted if found), sum(sum(found.values()) for _, found in counted)
    having = Counter(term for _, found in counted for term in found)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, words in wanted.items():
        scored = []
        for doc_id, found in counted:
            span = 50 + 50 * sum(found.values()) * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * having[word] + 1))) * (10**9 * found[word] // (1000 * found[word] + 20 * span)) for word in words if word in found)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, place + 1, doc_id, -score) for place, (score, _, doc_id) in enumerate(sorted(scored, key=lambda row: (row[:2], row[2] or 0))[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("automaton_bytes", [1_000_000, 60])
def test_best_documents_of_each_item(spark, automaton_bytes):
    # Made up for the test: ties, repeated rows, terms inside longer ones, other scripts, NULL and empty texts, one very long text.
    docs = [(i, f"Red fox {i % 5} met a.cat; été-{i % 3} naïve Ünder x{i % 7}y") for i in range(60)]
    docs += [(3, "red fox"), (3, "red fox"), (None, "RED dog"), (70, None), (71, ""), (72, "..."), (73, "foxes redfox re d"), (74, "fox " * 50_000), (75, "Été ÉTÉ été 中文 字")]
    items = [(1, "The red FOX?"), (2, "été 中文"), (3, None), (4, "nothing here matches"), (5, "x3y x3y dog"), (5, "cat"), (None, "dog 2"), (7, "")]
    got = search_items(spark.createDataFrame([(*row, 0, 0) for row in docs], DOCS).repartition(5), spark.createDataFrame(items, "item_id long, text string"), 7, automaton_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 0, 0)], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_items(docs.limit(0), items).count() == 0
    assert search_items(docs, items.limit(0)).count() == 0
