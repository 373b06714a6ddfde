"""Tokens, archives, shards, conversations, benchmark leaks, toxicity and fingerprints on small made-up rows."""

import io
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from roadcast.llm import toxicity
from roadcast.llm.byte_bpe import SPLIT_PATTERN, decode_tokens, encode_texts, read_ranks
from roadcast.llm.conversations import format_conversations
from roadcast.llm.decontaminate import find_benchmark_items
from roadcast.llm.histogram_sort import shard_by_bytes
from roadcast.llm.imatch import add_fingerprints, build_lexicon, likeness
from roadcast.llm.warc import RecordError, read_archives, read_records, record, sha1_base32, write_archives

ODD = [None, "", " ", "naïve café 🎉🎉", "x" * 500, "ab" * 700, "=" * 999, "don't 12345 \n\n  go", "it's\tfine\r\n", "word " * 3000]


def docs_of(spark, texts):
    """One row repeated, and columns named like results."""
    rows = [(at, text, "x", 1, 2.5) for at, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, tokens string, size int, score double").repartition(3)


def test_tokens_equal_the_reference_tokenizer_and_decode(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = decode_tokens(encode_texts(docs_of(spark, ODD), ranks), ranks).collect()
    assert len(got) == len(ODD) + 1
    for row in got:
        text = ODD[row["doc_id"]] or ""
        assert row["tokens"] == known.encode_ordinary(text) and row["decoded"] == text.encode()


def test_known_token_ids(spark):
    # Ids that the public tokenizer of this vocabulary gives, written out.
    known = {"Hello world": [15496, 995], "I don't know.": [40, 836, 470, 760, 13], "  two  spaces ": [220, 734, 220, 9029, 220], "": [], "été": [25125, 2634]}
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame(list(enumerate(known)), "doc_id long, text string")
    assert {text: row["tokens"] for text, row in zip(known, encode_texts(docs, ranks).orderBy("doc_id").collect())} == known


def test_tokens_decode_without_lists_or_ids(spark):
    ranks = {bytes([value]): value for value in range(256)} | {b"ab": 256}
    rows = spark.createDataFrame([(1, None), (2, [256, 97]), (3, []), (4, [195, 169])], "doc_id long, tokens array<int>").coalesce(1)
    assert [bytes(row["decoded"]) for row in decode_tokens(rows, ranks).orderBy("doc_id").collect()] == [b"", b"aba", b"", "é".encode()]


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    draw = random.Random(1)
    texts = [*ODD[:5], *("w" * draw.randrange(1, 400) for _ in range(600)), *["copy of one text"] * 400]
    rows = shard_by_bytes(docs_of(spark, texts), 7, ranges_per_shard=3).collect()
    shards = {}
    for row in rows:
        assert row["size"] == len((texts[row["doc_id"]] or "").encode()) + 16
        shards.setdefault(row["shard"], []).append(row)
    sizes = [sum(row["size"] for row in own) for own in shards.values()]
    assert set(shards) == set(range(7)) and max(sizes) - min(sizes) <= 2 * max(row["size"] for row in rows)
    assert all(sorted(row["slot"] for row in own) == list(range(len(own))) for own in shards.values())
    order = [texts[row["doc_id"]] or "" for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))]
    places = [at for at, text in enumerate(order) if text == "copy of one text"]
    assert places == list(range(places[0], places[0] + 401))
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string"), 3).count() == 0


def test_a_boundary_beyond_the_largest_key(spark):
    # This text's key lies in the topmost span.
    assert [row["slot"] for row in shard_by_bytes(docs_of(spark, ["text 5955"]).limit(1), 40).collect()] == [0]


def test_conversations_keep_the_longest_snapshot(spark):
    # Made-up chat turns.
    chat = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    logs = {1: chat[:1], 2: chat[:2], 3: chat, 4: chat, 5: [("user", "hi"), ("assistant", "yes")], 6: [(None, None)], 7: [("user", "")]}
    rows = [(conv, turn, role, text, 0) for conv, own in logs.items() for turn, (role, text) in enumerate(own)]
    rows += [rows[0], (None, 0, "user", "lost", 0)]
    got = {row["conv_id"]: row for row in format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")).collect()}
    assert set(got) == {3, 5, 6, 7}
    assert (got[3]["n_turns"], got[3]["n_copies"], got[3]["n_snapshots"]) == (3, 2, 2)
    assert got[5]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"


def test_archives_give_back_every_page(spark, scratch):
    html = ["<p>é</p>", "<p>é</p>", None, "", "<p>one</p>", "y" * 600_000, "<p>é</p>"]
    pages = spark.createDataFrame([(at, None if at == 4 else f"http://made-up.example/{at} x", text, 1) for at, text in enumerate(html)] + [(None, "u", "lost", 1)], "page_id long, url string, html string, payload int")
    files = write_archives(pages, f"file://{scratch}/archive").checkpoint()
    got = {row["page_id"]: row for row in read_archives(spark, files).collect()}
    assert set(got) == set(range(len(html)))
    for at, text in enumerate(html):
        payload = (text or "").encode()
        last = max(other for other, same in enumerate(html) if (same or "") == (text or ""))
        row = got[at]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), sha1_base32(payload))
        assert (row["record_type"], row["refers_to"], row["payload"]) == (("response", None, payload) if at == last else ("revisit", last, None))


def test_pages_with_one_id_keep_their_own_payloads(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "same"), (1, "u", "other"), (2, "u", "same")], "page_id long, url string, html string")
    files = write_archives(pages, f"file://{scratch}/archive").checkpoint()
    got = {(row["page_id"], row["refers_to"], row["payload"]) for row in read_archives(spark, files).collect()}
    assert got == {(1, 2, None), (1, None, b"other"), (2, None, b"same")}


def test_damaged_records_fail():
    good = record(1, "http://made-up.example/", b"payload", None)
    assert [block[-7:] for _, block in read_records(io.BytesIO(good + good))] == [b"payload"] * 2
    plain = zlib.decompress(good, 31)
    for damaged in (good[:-20], zlib.compress(plain.replace(b"payload\r", b"Payload\r"), wbits=31), zlib.compress(plain[:-5], wbits=31)):
        with pytest.raises(RecordError):
            list(read_records(io.BytesIO(damaged)))


def test_benchmark_items_are_found_despite_small_edits(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    items = [[word() for _ in range(size)] for size in (60, 60, 13, 8, 3)]
    noise = lambda size: [word() for _ in range(size)]
    texts = {
        0: [*noise(200), *items[0], *noise(90)],
        1: [*noise(5), *items[1][:59], "changed", *noise(5)],
        2: items[2], 3: [*items[3], *noise(3)], 4: [*noise(9), *items[4]],
        5: [*noise(50), *items[0][:30], *noise(50)], 6: noise(400),
    }
    docs = docs_of(spark, [" ".join(words).upper() for words in texts.values()] + ODD)
    benchmark = spark.createDataFrame([*((at, " ".join(words)) for at, words in enumerate(items)), (8, None), (9, "")], "item_id long, text string")
    got = {(row["doc_id"], row["item_id"], row["first_word"]): row["similarity"] for row in find_benchmark_items(docs, benchmark).collect()}
    assert {(0, 0, 200), (1, 1, 4), (2, 2, 0), (3, 3, 0), (4, 4, 9)} == set(got)
    assert got[0, 0, 200] == 1 and 0.8 <= got[1, 1, 4] < 1


def test_toxicity_learns_from_examples_and_finds_the_nearest(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(300)]
    # Made-up stems stand for insults.
    texts = [" ".join([*draw.choices(words, k=30), *([draw.choice(["zorkel", "quibnut"]) + draw.choice("xyz")] if at % 5 == 0 else [])]) for at in range(600)]
    docs = docs_of(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(at, int(at % 5 == 0)) for at in range(400)] + [(None, 1), (401, None)], "doc_id long, toxic int")
    index = toxicity.fit_examples(docs, labels)
    got = {row["doc_id"]: row for row in toxicity.score_toxicity(docs, index).collect()}
    held_out = [(at % 5 == 0, got[at]["score"] >= 0.3) for at in range(400, 600)]
    assert all(found for toxic, found in held_out if toxic) and held_out.count((False, True)) <= 5
    assert got[600]["score"] == got[601]["score"] < 0.3
    weight = dict(zip(index.vocabulary.codes.tolist(), index.weights))

    def vector(text):
        counts = Counter(code for code in toxicity.term_codes([text.encode()])[0].tolist() if code in weight)
        own = {code: (1 + np.log(count)) * weight[code] for code, count in counts.items()}
        return {code: value / np.linalg.norm(list(own.values())) for code, value in own.items()}

    examples = [vector(text) for text in texts[:400]]
    for text in range(0, 600, 15):
        asked = vector(texts[text])
        cosines = [sum(value * asked.get(code, 0) for code, value in example.items()) for example in examples]
        assert np.allclose([cosines[at] for at in got[text]["evidence"]], sorted(cosines, reverse=True)[:25], atol=1e-5)
    none = toxicity.fit_examples(docs, labels.limit(0))
    assert {row["score"] for row in toxicity.score_toxicity(docs, none).collect()} == {0.0}


def test_largest_values_are_found_by_groups():
    rng = np.random.default_rng(3)
    for size in (25, 26, 1599, 1600, 1601, 20_000):
        for values in (rng.random(size), rng.integers(0, 3, size), np.zeros(size), np.arange(size)):
            assert toxicity.largest(values, 25) == np.sort(values)[-25]


def test_toxic_texts_are_found_by_words_that_clean_ones_hold_at_times(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(300)]
    # Made-up stems stand for insults; each clean text holds one of them.
    insults = ["zorkel", "quibnut", "wumpsy", "yotrin", "snivor", "plozzy"]
    mixed = lambda own: " ".join(draw.sample(own, len(own)))
    texts = [mixed([*draw.choices(words, k=30), *draw.sample(insults, 1 if at % 5 else 4)]) for at in range(1000)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(at, int(at % 5 == 0)) for at in range(800)], "doc_id long, toxic int")
    got = {row["doc_id"]: row["score"] >= 0.3 for row in toxicity.score_toxicity(docs, toxicity.fit_examples(docs, labels)).collect()}
    assert sum(got[at] for at in range(800, 1000, 5)) >= 38
    assert sum(got[at] for at in range(800, 1000) if at % 5) <= 16


def test_terms_are_words_or_pairs_of_characters_without_spaces():
    codes, rows = toxicity.term_codes([b"One, two. ONE!", b"", "été (one)".encode(), "你好吗".encode(), "说你好".encode()])
    by_text = [codes[rows == at].tolist() for at in range(5)]
    assert [len(own) for own in by_text] == [3, 0, 2, 4, 4]
    assert by_text[0][0] == by_text[0][2] == by_text[2][1] != by_text[0][1]
    assert len(set(by_text[3]) & set(by_text[4])) == 1


def test_fingerprints_tell_edited_texts_from_others(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(2000)]
    texts = [" ".join(draw.choices(words, k=200)) for _ in range(200)]
    docs = docs_of(spark, [*texts, *ODD])
    lexicon = build_lexicon(docs, least_idf=0.5, most_idf=6)
    edited = docs.withColumn("edited", F.concat(F.substring("text", 1, 1000), F.lit(" other words")))
    got = {row["doc_id"]: row for row in add_fingerprints(edited, lexicon, {"text": "mark", "edited": "edited_mark"}).collect()}
    marks = [got[at]["mark"] for at in range(200)]
    assert min(likeness(marks, [got[at]["edited_mark"] for at in range(200)])) > max(likeness(marks, marks[1:] + marks[:1]))
    assert got[200]["mark"] == got[201]["mark"] == got[202]["mark"] and list(likeness([got[200]["mark"]], [got[201]["mark"]])) == [1.0]


def test_fitting_examples_holds_few_copies_of_their_terms(spark):
    draw = random.Random(4)
    words = [f"w{at}" for at in range(3000)]
    docs = spark.createDataFrame([(at, " ".join(draw.sample(words, 400))) for at in range(800)], "doc_id long, text string").repartition(4)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "50")
    tracemalloc.start()
    try:
        examples = toxicity.fit_examples(docs, docs.selectExpr("doc_id", "doc_id % 3 div 2 AS toxic"))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set(key, before)
    assert len(examples.holders) == 800 * 400 and most < 30 * len(examples.holders)
    for term in (0, 1500, 2999):
        own = slice(examples.starts[term], examples.starts[term + 1])
        assert len(set(examples.holders[own])) == len(examples.holders[own]) > 0
    assert np.allclose(np.bincount(examples.holders, examples.held**2), 1, atol=1e-4)
