"""Near-duplicates, repeated passages and repeated byte strings against brute force, on small made-up texts."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from roadcast.llm import suffix_dedup
from roadcast.llm.components import smallest_reachable
from roadcast.llm.repeated_passages import remove_repeated_passages
from roadcast.llm.shared_windows import minimizers, part_of
from roadcast.llm.simhash import near_duplicates, near_links, simhash
from roadcast.llm.suffix_dedup import remove_repeated_bytes
from roadcast.session import ship_package

SCHEMA = "doc_id long, text string, id string, kept int, simhash int, removed string"


def made_up_texts(seed=3):
    """Texts that share passages, with odd rows: NULL, empty, blank, very long, periodic and not ASCII."""
    draw = random.Random(seed)
    words = ["a", "bb", "été", "d", "Ee", "f.", "gg", "hh"]
    passages = [" ".join(draw.choices(words, k=14)) for _ in range(4)]
    texts = []
    for _ in range(40):
        parts = [" ".join(draw.choices(words, k=draw.randrange(1, 20))) for _ in range(3)]
        texts.append("\n".join([parts[0], draw.choice(passages), parts[1], draw.choice(passages)[draw.randrange(20):], parts[2]]))
    return [*texts, texts[0], texts[1] + " more", None, "", " \t\n", "a " * 9000, "a " * 300, "é" * 200, "x"]


def frame(spark, texts):
    """Rows in mixed order, one of them repeated, with columns named like results."""
    rows = [(at, text, "x", 1, 2, None) for at, text in enumerate(texts)]
    return spark.createDataFrame([*rows[::2], *rows[1::2], rows[5]], SCHEMA).repartition(5)


def removed_by_hand(texts, length):
    """For each token sequence, which tokens an earlier sequence's windows cover."""
    seen, out = set(), []
    for tokens in texts:
        gone, own = [False] * len(tokens), set()
        for start in range(len(tokens) - length + 1):
            window = tuple(tokens[start : start + length])
            own.add(window)
            if window in seen:
                gone[start : start + length] = [True] * length
        seen |= own
        out.append(gone)
    return out


@pytest.mark.parametrize("first_words", [3, 6, 12])
def test_repeated_passages_equal_brute_force(spark, first_words):
    texts = made_up_texts()
    got = remove_repeated_passages(frame(spark, texts), passage_words=12, first_words=first_words).collect()
    tokens = [(text or "").encode().split() for text in texts]
    want = removed_by_hand(tokens, 12)
    assert len(got) == len(texts) + 1
    for row in got:
        own, gone = tokens[row["doc_id"]], want[row["doc_id"]]
        assert (row["n_words"], sum(b - a for a, b in row["removed"])) == (len(own), sum(gone))
        assert row["kept"].encode() == b" ".join(word for word, out in zip(own, gone) if not out)


def test_repeated_bytes_equal_brute_force(spark):
    texts = made_up_texts()
    got = remove_repeated_bytes(frame(spark, texts), length=26).collect()
    tokens = [(text or "").encode() for text in texts]
    want = removed_by_hand(tokens, 26)
    assert len(got) == len(texts) + 1
    for row in got:
        own, gone = tokens[row["doc_id"]], want[row["doc_id"]]
        assert [list(span) for span in row["removed"]] == np.flatnonzero(np.diff([False, *gone, False])).reshape(-1, 2).tolist()
        assert row["kept"] == bytes(byte for byte, out in zip(own, gone) if not out)


def test_anchors_that_are_taken_for_each_other_change_nothing(spark, monkeypatch):
    ship_package()
    docs = frame(spark, made_up_texts())
    found = lambda: sorted(map(str, remove_repeated_bytes(docs, length=26).collect()))
    want = found()
    # With one byte of their hashes most anchors meet others.
    monkeypatch.setattr(suffix_dedup, "ANCHOR_HASH_BYTES", 1)
    assert found() == want


def test_minimizers_fill_all_parts_alike():
    hashes = np.random.default_rng(1).integers(0, 2**64, 400_000, np.uint64)
    sizes = np.bincount(part_of(hashes[minimizers(hashes, 35)], 64), minlength=64)
    assert sizes.max() < 1.3 * sizes.mean() and sizes.min() > 0.7 * sizes.mean()


def test_rows_without_id_are_kept_whole(spark):
    text = "one two three four five six seven eight nine ten eleven twelve thirteen"
    docs = spark.createDataFrame([(1, text), (None, text), (None, text)], "doc_id long, text string")
    assert [row["kept"] for row in remove_repeated_passages(docs, passage_words=5).collect()] == [text] * 3
    assert [row["kept"] for row in remove_repeated_bytes(docs).collect()] == [text.encode()] * 3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for found in (remove_repeated_passages(docs), remove_repeated_bytes(docs), near_duplicates(docs)):
        assert found.count() == 0


def test_simhash_counts_majority_bits():
    text = b"The cat  sat on\tthe mat the cat sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[at : at + 3]), 42) for at in range(len(words) - 2)]
    want = sum((2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit for bit in range(64))
    assert simhash(text, 3) == want
    assert simhash(b"One two", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash(b" \n", 3) == 0


def components_by_hand(values, radius):
    """Smallest index that each value reaches over steps of at most `radius` bits."""
    found = list(range(len(values)))
    for start in range(len(values)):
        if found[start] == start:
            open_ = [start]
            while open_:
                at = open_.pop()
                for other in range(start + 1, len(values)):
                    if found[other] == other and (values[at] ^ values[other]).bit_count() <= radius:
                        found[other] = start
                        open_.append(other)
    return found


def test_near_links_connect_what_is_near(spark):
    draw = random.Random(5)
    values = [0, 2**64 - 1, 1, 3]
    for _ in range(40):
        value = draw.getrandbits(64)
        values.append(value)
        for _ in range(draw.randrange(4)):
            for bit in draw.sample(range(64), draw.randrange(1, 5)):
                value ^= 1 << bit
            values.append(value)
    values = list(dict.fromkeys(values))
    signed = [value - 2**64 if value >= 2**63 else value for value in values]
    links = near_links(spark.createDataFrame([(value,) for value in signed], "simhash long"), 3)
    roots = {row["node"]: row["root"] for row in smallest_reachable(links).collect()}
    groups, want = defaultdict(set), defaultdict(set)
    for at, (value, first) in enumerate(zip(signed, components_by_hand(values, 3))):
        groups[roots.get(value, value)].add(at)
        want[first].add(at)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_near_duplicates_name_the_smallest_id(spark):
    texts = made_up_texts()
    got = {row["doc_id"]: (row["simhash"] % 2**64, row["component"]) for row in near_duplicates(frame(spark, texts)).collect()}
    prints = [simhash((text or "").encode(), 3) for text in texts]
    assert got == {at: (value, first) for at, (value, first) in enumerate(zip(prints, components_by_hand(prints, 3)))}


def test_components_of_long_paths_and_stars(spark):
    links = [(at, at + 1) for at in range(100, 140)] + [(7, at) for at in range(200, 260)] + [(9, 9), (300, 259), (None, 5)]
    roots = {row["node"]: row["root"] for row in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {at: 100 for at in range(101, 141)} | {at: 7 for at in range(200, 260)} | {300: 7}
