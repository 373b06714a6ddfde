"""The corpus pipeline and its stages, on small made-up documents."""

import os
import random

import pytest

import corpus_pipeline
from roadcast.llm.texts import corpus_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def folder(spark, scratch):
    """Tables with toxic texts, copies, a shared passage, a benchmark leak and odd rows, all made up for the test."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghijk", k=5)) for _ in range(900)]
    prose = lambda size: " ".join(draw.choices(words, k=size))
    texts = {at: prose(80) for at in range(200)}
    for at in range(0, 100, 4):
        texts[at] += f" zorkel{draw.choice('xyz')} quibnut{draw.choice('xyz')}"
    passage, item = prose(60), prose(40)
    texts |= {300: texts[101], 301: prose(30) + " " + passage, 302: passage + " " + prose(30), 303: prose(20) + " " + item + " " + prose(20), 304: passage, 305: None}
    rows = [(at, text) for at, text in texts.items()] + [(306, texts[103]), (None, texts[105]), (None, texts[0]), (None, prose(50)), (307, texts[107]), (307, texts[107])]
    spark.createDataFrame([(at, text, "en", "web", len(text or "")) for at, text in rows], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(at, 1, int(at % 4 == 0 and at < 100)) for at in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_keep_clean_documents_and_their_columns(spark, folder):
    docs = corpus_table(spark, folder, "documents")
    kept, texts = {}, {row["doc_id"]: row["text"] for row in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        kept[name] = [(row["doc_id"], row["text"]) for row in out.collect()]
    ids = {name: [doc_id for doc_id, _ in rows] for name, rows in kept.items()}
    toxic = set(range(0, 100, 4))
    assert not toxic & set(ids["toxicity"]) and len(ids["toxicity"]) >= 0.97 * (docs.count() - 26)
    assert ids["toxicity"].count(None) == 2  # the toxic one without an id is gone

    alone = sorted(ids["near_duplicates"], key=str)
    assert {300, 306}.isdisjoint(alone) and {101, 103, 105, 305}.issubset(alone) and alone.count(None) == 1
    assert alone.count(107) == 1 and 307 not in alone and len(alone) == 212 - 6  # six rows are copies of others

    cut = dict(row for row in kept["repeated_passages"] if row[0] is not None)
    assert 304 not in cut and cut[301] == texts[301] and len(cut[302].split()) == 30 and cut[305] is None
    assert set(ids["benchmark_leaks"]) == set(texts) - {303}


def test_whole_run_encodes_what_is_left(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    rows = out.collect()
    assert 150 < len(rows) < 190 and all(row["n_tokens"] == len(row["tokens"]) for row in rows)
    originals = {row["doc_id"]: row["text"] or "" for row in corpus_table(spark, folder, "documents").collect()}
    assert all(row["text"] == originals[row["doc_id"]] for row in rows if row["doc_id"] and row["doc_id"] < 300)


def test_dropping_documents_does_not_shuffle_texts(spark, folder):
    docs = corpus_table(spark, folder, "documents")
    # Spark cannot tell how many rows come from an RDD.
    dropped = spark.createDataFrame(spark.sparkContext.parallelize([(101,), (101,), (300,)]), "doc_id long")
    left = corpus_pipeline.without(docs, dropped)
    assert left.count() == docs.count() - 2
    assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()


def test_encoding_takes_one_python_process_for_a_task(spark, folder):
    encoded = corpus_pipeline.encode(spark, corpus_table(spark, folder, "documents"), folder)
    assert encoded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_empty_tables(spark, scratch):
    for name, columns in {"documents": SCHEMA, "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0 and os.path.isdir(scratch)
