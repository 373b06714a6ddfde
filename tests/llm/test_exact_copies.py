"""Exact deduplication against plain Python, on small made-up rows."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from roadcast.llm.exact_dedup import find_copies, one_space, remember_texts, sha256

SCHEMA = "doc_id long, text string, digest string, entry int"
# Made up for the test: copies that differ in blanks alone, empty and NULL texts, a repeated row, a row without id.
TEXTS = [
    (7, "one  two\tthree"), (3, "one two three"), (9, "one two three "), (4, None), (2, ""), (8, " "), (8, "\n"), (11, "été  chaud"), (12, "été chaud"),
    (12, "été chaud"), (None, "one two\n\nthree"), (None, "alone"), (20, "word " * 30_000), (21, "word  " * 30_000), (22, "One two three"), (23, "one two three"),
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        out += [(doc_id, ids[0], len(ids), place == 0) for place, doc_id in enumerate(ids)]
    return sorted(out, key=str)


def found(spark, path, checkpoint, digest):
    state = remember_texts(spark, path, checkpoint, digest=digest)
    return sorted(map(tuple, find_copies(spark, path, state, digest=digest).drop("digest").collect()), key=str)


def land(spark, rows, path):
    spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(2).write.mode("append").parquet(path)


def test_copies_of_each_text_as_files_land(spark, scratch):
    path = f"{scratch}/docs"
    land(spark, TEXTS[:9], path)
    assert found(spark, path, f"{scratch}/seen", sha256) == expected(TEXTS[:9])
    land(spark, TEXTS[9:], path)
    # The second run reads the new files alone, and a smaller doc_id takes over.
    assert found(spark, path, f"{scratch}/seen", sha256) == expected(TEXTS)
    assert found(spark, path, f"{scratch}/seen", sha256) == expected(TEXTS)


def test_texts_with_one_digest_are_told_apart(spark, scratch):
    land(spark, TEXTS, f"{scratch}/docs")
    assert found(spark, f"{scratch}/docs", f"{scratch}/seen", lambda text: F.char_length(text) % 3) == expected(TEXTS)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/docs")
    assert found(spark, f"{scratch}/docs", f"{scratch}/seen", sha256) == []


def test_one_space(spark):
    texts = ["a b", "a  b", "a\tb", "\r\n", " a\x0b\x0cb ", "", None, "a b"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(one_space(F.col("text"))).collect()
    assert [row[0] for row in rows] == [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
