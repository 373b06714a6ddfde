"""Substring dedup over bytes by a suffix array that Spark sorts in ranges.

Every stretch of `length` bytes is a suffix cut to that length.  Suffixes are
range-partitioned by the bytes at their anchor, the place of their least 16-byte
hash: equal suffixes have equal anchors, so neighbouring suffixes of one anchor
travel as one fragment of text.  Spark samples the splitters; a task sorts its
suffixes by multikey sort, eight bytes at a time, and compares equal neighbours.
An anchor whose fragments fall on both sides of a splitter is settled afterwards
by a minimum over equal suffixes.  Before any text is moved, hashes settle what
needs no sorting: of equal fragments only the one with the smallest id goes on,
and anchors that then stand in one document alone cannot belong to a repeated suffix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.shared_windows import BATCH_BYTES, minimizers, part_of
from roadcast.llm.texts import eight_bytes, in_pieces, mix, spread, utf8

ANCHOR = 16
#: Bytes of an anchor's hash that are sent, the lowest ones, as anchors have small hashes.  Two
#: anchors that agree in these only cost a comparison of text; equal fragments have another hash too.
ANCHOR_HASH_BYTES = 6
#: Suffixes that a task sorts at a time, if no single anchor has more.
SORTED_AT_ONCE = 200_000
#: Bytes of text that a task hashes at a time, if no single text has more.
HASHED_AT_ONCE = 500_000
#: Ranges of hashes for each shuffle partition; a task holds one range at a time.
RANGES_PER_PARTITION = 8
#: Fragments in a batch that a task sends on.
CUT_AT_ONCE = 20_000


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes from each place on."""
    words = eight_bytes(data)
    return mix(mix(words[: -ANCHOR + 1]) + words[8 : len(words) - ANCHOR + 9])


def multikey_order(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows by several columns, sorting by a later column only where all earlier ones are equal.

    Also tells which rows, in that order, begin a run of equal rows.
    """
    order = np.argsort(columns[0], kind="stable")
    values = columns[0][order]
    begins = np.concatenate([[True], values[1:] != values[:-1]])[: len(order)]
    for column in columns[1:]:
        tied = np.flatnonzero(~begins | ~np.append(begins[1:], True))
        if not len(tied):
            break
        run = np.cumsum(begins)[tied]
        rows = order[tied]
        rows = rows[np.lexsort((column[rows], run))]
        order[tied] = rows
        values = column[rows]
        begins[tied[1:]] |= values[1:] != values[:-1]
    return order, begins


def _least_by_run(order: np.ndarray, begins: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id among the rows equal to it."""
    at = np.flatnonzero(begins)
    out = np.empty_like(ids)
    if len(at):
        out[order] = np.repeat(np.minimum.reduceat(ids[order], at), np.diff(np.append(at, len(order))))
    return out


def _texts_as_one(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(text) for text in texts], np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths


def _binary(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Byte strings cut from `data`."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[spread(starts, lengths)])])


def _fragments(data: np.ndarray, begin: np.ndarray, lengths: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of the texts' suffixes, each with the fragment that its suffixes make up.

    Returns the anchors' hashes, hashes of the whole fragments, their texts,
    first places, numbers of suffixes and the anchors' places in them.
    """
    reach = length - ANCHOR + 1
    hashes = anchor_hashes(data)
    at = minimizers(hashes, reach)
    found = hashes[at]
    # An anchor takes over when it comes into reach, if its hash is less than the last one's, or else when that one is out of reach.
    first = np.concatenate([[0], np.where(found[1:] < found[:-1], at[1:] - reach + 1, at[:-1] + 1)])
    end = np.minimum.accumulate(np.append(first[1:], len(data) - length + 1)[::-1])[::-1]
    text = np.searchsorted(begin, at, side="right") - 1
    first, end = np.maximum(first, begin[text]), np.minimum(end, begin[text] + lengths[text] - length + 1)
    used = end > first
    found, first, end, text, at = (values[used] for values in (found, first, end, text, at))
    # The first and the last suffix together hold every byte of a fragment.
    whole = mix(found + (end - first).astype(np.uint64))
    for suffix in (first, end - 1):
        for place in (*range(0, length - ANCHOR, ANCHOR), length - ANCHOR):
            whole = mix(whole + hashes[suffix + place])
    return found, whole, text, first - begin[text], end - first, at - first


def _told_by_hash(anchors: np.ndarray, wholes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fragments that a smaller id has too, and those of the others whose anchor several ids have."""
    gone, open_ = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
    if len(ids):
        order, _ = multikey_order([anchors, wholes, ids])
        anchor, whole, own = anchors[order], wholes[order], ids[order]
        begins = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        alike = np.flatnonzero(begins | np.concatenate([[True], whole[1:] != whole[:-1]]))
        gone[order] = own > np.repeat(own[alike], np.diff(np.append(alike, len(own))))
        left = order[~gone[order]]
        group = np.cumsum(begins)[~gone[order]]
        at = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        several = np.minimum.reduceat(ids[left], at) != np.maximum.reduceat(ids[left], at)
        open_[left] = np.repeat(several, np.diff(np.append(at, len(left))))
    return gone, open_


def _planes(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, which shuffle files compress better."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _from_planes(data: bytes, kind: type, planes: int | None = None) -> np.ndarray:
    """The numbers, of which only the first `planes` bytes may have been kept."""
    size = np.dtype(kind).itemsize
    kept = np.frombuffer(data, np.uint8).reshape(planes or size, -1)
    out = np.zeros((kept.shape[1], size), np.uint8)
    out[:, : len(kept)] = kept.T
    return out.view(kind).ravel()


def _open_fragments(docs: DataFrame, length: int) -> DataFrame:
    """id and `fragments`: what is left to do for its text, as numbers that `_unpacked` reads.

    Whole fragments are compared by two hashes first, within a batch of texts
    and then in ranges of hashes, so that of copied text nothing but these moves.
    """
    parts = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small = np.uint8 if length < 256 else np.uint16
    names = {"anchors": np.uint64, "wholes": np.uint64, "ids": np.int64, "starts": np.int32, "counts": small, "places": small}

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", BATCH_BYTES):
            found = []
            texts = utf8(batch["text"])
            rows = np.array([row for row, text in enumerate(texts) if len(text) >= length], np.int64)
            sizes = np.cumsum([len(texts[row]) for row in rows])
            for some in np.split(rows, np.flatnonzero(np.diff(sizes // HASHED_AT_ONCE)) + 1):
                if len(some):
                    anchors, wholes, text, *where = _fragments(*_texts_as_one([texts[row] for row in some]), length)
                    found.append((anchors, wholes, batch["id"].to_numpy()[some[text]], *where))
            if not found:
                continue
            columns = [np.concatenate(column).astype(kind) for column, kind in zip(zip(*found), names.values())]
            anchors, wholes, ids = columns[:3]
            gone, _ = _told_by_hash(anchors, wholes, ids)
            key = 2 * np.where(gone, ids % parts, part_of(anchors, parts)) + gone
            order = np.argsort(key, kind="stable")
            out = []
            for own in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
                hashes = [b"", b""] if gone[own[0]] else [_planes(anchors[own])[: ANCHOR_HASH_BYTES * len(own)], wholes[own].tobytes()]
                out.append((int(key[own[0]] // 2), *hashes, *(_planes(column[own]) for column in columns[2:])))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), [pa.int32(), *[pa.binary()] * 6])], ["part", *names])

    def compare(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()

        def joined(rows: list[dict]) -> dict[str, np.ndarray]:
            wholes = np.frombuffer(b"".join(row["wholes"] for row in rows), np.uint64)
            sent = {name: ANCHOR_HASH_BYTES if name == "anchors" else None for name in names if name != "wholes"}
            return {"wholes": wholes} | {name: np.concatenate([np.zeros(0, names[name]), *(_from_planes(row[name], names[name], planes) for row in rows)]) for name, planes in sent.items()}

        told, rest = joined([row for row in rows if not row["anchors"]]), joined([row for row in rows if row["anchors"]])
        gone, open_ = _told_by_hash(rest["anchors"], rest["wholes"], rest["ids"])
        ids = np.concatenate([told["ids"], rest["ids"][gone], rest["ids"][open_]])
        start, count, place = (np.concatenate([told[name], rest[name][gone], rest[name][open_]]).astype(np.int64) for name in ("starts", "counts", "places"))
        is_open = np.arange(len(ids)) >= len(ids) - np.count_nonzero(open_)
        return pa.table({"id": ids, "fragment": start << 32 | count << 17 | place << 1 | is_open})

    sent = docs.mapInArrow(send, "part int, anchors binary, wholes binary, ids binary, starts binary, counts binary, places binary")
    found = sent.groupBy("part").applyInArrow(compare, "id long, fragment long")
    return found.groupBy("id").agg(F.collect_list("fragment").alias("fragments"))


def _unpacked(fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First place, number of suffixes and anchor of fragments, and whether other documents' text must settle them."""
    return fragments >> 32, fragments >> 17 & 0x7FFF, fragments >> 1 & 0xFFFF, (fragments & 1).astype(bool)


def _settle(fragments: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Repeated suffixes of one range of anchors: spans to remove, and suffixes that other ranges may still settle."""
    data, begin, sizes = _texts_as_one(fragments["fragment"].to_pylist())
    ids, starts, anchors = (fragments[name].to_numpy().astype(np.int64) for name in ("id", "start", "anchor"))
    words = eight_bytes(data)
    order, begins = multikey_order([words[begin + anchors], words[begin + anchors + 8]])
    group = np.cumsum(begins)
    counts = sizes[order] - length + 1
    block = np.cumsum(counts) // SORTED_AT_ONCE
    # A block ends only where an anchor does.
    block = np.maximum.accumulate(block[np.searchsorted(group, group)])
    for own in np.split(np.arange(len(order)), np.flatnonzero(np.diff(block)) + 1):
        rows = order[own]
        suffixes = spread(begin[rows], counts[own])
        row = np.repeat(rows, counts[own])
        run, begins = multikey_order([words[suffixes + min(at, length - 8)] for at in range(0, length, 8)])
        repeated = ids[row] > _least_by_run(run, begins, ids[row])
        start = starts[row] + suffixes - begin[row]
        edges = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (repeated[1:] != repeated[:-1])]))
        last = np.append(edges[1:], len(row)) - 1
        told = repeated[edges]
        yield _spans(ids[row[edges[told]]], start[edges[told]], start[last[told]] + length)
        outer = np.repeat((group[own] == group[0]) | (group[own] == group[-1]), counts[own]) & ~repeated
        if outer.any():
            places = suffixes[outer]
            yield _spans(ids[row[outer]], start[outer], start[outer] + length, _binary(data, places, np.full(len(places), length)))


def _fragment_rows(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, anchors: np.ndarray, fragments: pa.Array) -> pa.RecordBatch:
    numbers = [pa.array(column.astype(np.int32)) for column in (starts, ends, anchors)]
    return pa.RecordBatch.from_arrays([pa.array(ids), *numbers, fragments], ["id", "start", "end", "anchor", "fragment"])


def _spans(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, suffixes: pa.Array | None = None) -> pa.RecordBatch:
    suffixes = pa.nulls(len(ids), pa.binary()) if suffixes is None else suffixes
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32)), suffixes], ["id", "start", "end", "suffix"])


def remove_repeated_bytes(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, n_bytes, removed (array of first and end byte of each removed span) and kept (binary: the other bytes).

    A byte is removed if it lies in a stretch of `length` bytes (24 to 32,000) of its
    document that a document with a smaller id has too; all stretches are judged
    on the input.  ids are longs, each of one document; repeated rows give repeated
    results, and a row without an id is kept whole and removes nothing from others.
    NULL and empty texts have no bytes.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # Dealt by id once, for both joins.
    known = chosen.where("id IS NOT NULL")
    by_id = known.repartition("id")

    def cut_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            data, begin, _ = _texts_as_one(utf8(batch["text"]))
            ids, lists = batch["id"].to_numpy(), batch["fragments"]
            row = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            packed = lists.flatten().to_numpy()
            order = np.lexsort((packed, row))
            row = row[order]
            first, counts, anchor, is_open = _unpacked(packed[order])
            end = first + counts + length - 1
            # Spans known to go are joined where they touch.
            own, a, b = row[~is_open], first[~is_open], end[~is_open]
            edges = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (a[1:] > b[:-1])])) if len(own) else own
            last = np.append(edges[1:], len(own))[: len(edges)] - 1
            yield _fragment_rows(ids[own[edges]], a[edges], b[last], np.zeros(len(edges)), pa.nulls(len(edges), pa.binary()))
            own, a, b = row[is_open], first[is_open], end[is_open]
            for some in np.split(np.arange(len(own)), range(CUT_AT_ONCE, len(own), CUT_AT_ONCE)):
                yield _fragment_rows(ids[own[some]], a[some], b[some], anchor[is_open][some], _binary(data, begin[own[some]] + a[some], (b - a)[some]))

    fragments = by_id.join(_open_fragments(known, length), "id").mapInArrow(cut_fragments, "id long, start int, end int, anchor int, fragment binary")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = fragments.repartitionByRange(ranges, F.substring("fragment", F.col("anchor") + 1, F.lit(ANCHOR)), "id")

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            known_to_go = batch.filter(pc.is_null(batch["fragment"]))
            yield _spans(*(known_to_go[name].to_numpy() for name in ("id", "start", "end")))
            held.append(batch.filter(pc.is_valid(batch["fragment"])))
        if sum(batch.num_rows for batch in held):
            yield from _settle(pa.Table.from_batches(held), length)

    found = dealt.mapInArrow(settle, "id long, start int, end int, suffix binary")
    # A range keeps a suffix only for the smallest id that has it there; a span without one stands alone.
    alike = Window.partitionBy("suffix", *(F.when(F.isnull("suffix"), F.col(name)) for name in ("id", "start")))
    spans = found.withColumn("least", F.min("id").over(alike)).where("suffix IS NULL OR id > least")
    spans = spans.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            texts, removed, kept = utf8(batch["text"]), [], []
            for text, starts, ends in zip(texts, batch["starts"].to_pylist(), batch["ends"].to_pylist()):
                edges = np.zeros(0, np.int64)
                if starts:
                    depth = np.cumsum(np.bincount(starts, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1))
                    edges = np.flatnonzero(np.diff(depth > 0, prepend=False))
                removed.append(edges.reshape(-1, 2).tolist())
                outside = [0, *edges.tolist(), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(outside[::2], outside[1::2])))
            columns = [batch["id"], pa.array([len(text) for text in texts], pa.int64()), pa.array(removed, pa.list_(pa.list_(pa.int32()))), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "removed", "kept"])

    without_id = chosen.where("id IS NULL").select("*", *(F.lit(None).cast("array<int>").alias(name) for name in ("starts", "ends")))
    cut_up = "id long, n_bytes long, removed array<array<int>>, kept binary"
    return by_id.join(spans, "id", "left").mapInArrow(cut, cut_up).union(without_id.mapInArrow(cut, cut_up)).withColumnRenamed("id", id_column)
