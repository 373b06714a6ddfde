"""The trie of all conversations: which beginnings they share, how often, and what sharing saves.

Conversations are sorted as sequences of turn digests and dealt out in ranges of
that order.  All conversations that share a beginning lie next to each other, so a
beginning of d turns is an interval in which neighbours have at least d turns in
common.  A sparse table of the neighbours' common lengths answers the least one of
any stretch at once, and each beginning searches its interval's left and right end by
halving steps.  Figures of an interval are differences of running totals; intervals
that cross the ranges' borders are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.texts import mix, shared_folder, spread

WORD = r"[^\x20\x09-\x0D]+"
CODE_BYTES = 16
#: Ids that are joined into one text before they are hashed.
IDS_PER_BLOCK = 50_000
ROWS_OUT = 100_000


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, its turns' digests joined in order, each turn's words, and a digest of the whole."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    code = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    coded = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", code.alias("code"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("one"))
    if conversations is not None:
        coded = coded.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(None).alias("one")))
    placed = coded.groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("turns"))
    codes = F.unhex(F.array_join(F.transform("turns.code", F.hex), ""))
    return placed.select("conv_id", codes.alias("codes"), F.col("turns.words").alias("words"), F.unhex(F.md5(codes)).alias("whole"))


def ends_digests(sequences: DataFrame) -> DataFrame:
    """For each distinct sequence (`whole`) the SHA-256 of its conv_ids, ascending and joined by commas.

    Ids are sorted and joined in ranges, so even the ids of a sequence that very many
    conversations have meet in one task only as a few long texts, one at a time.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids = None, []

        def block():
            return pa.RecordBatch.from_pylist([{"whole": held, "first": ids[0], "ids": ",".join(map(str, ids))}], pa.schema([("whole", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]))

        for batch in batches:
            for whole, conv_id in zip(batch["whole"].to_pylist(), batch["conv_id"].to_pylist()):
                if ids and (whole != held or len(ids) == IDS_PER_BLOCK):
                    yield block()
                    ids = []
                held = whole
                ids.append(conv_id)
        if ids:
            yield block()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, state = None, None
        for batch in batches:
            done = []
            for whole, ids in zip(batch["whole"].to_pylist(), batch["ids"]):
                if whole != held:
                    if state:
                        done.append((held, state.hexdigest()))
                    held, state = whole, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.as_py().encode())
            yield _digests(done)
        if state:
            yield _digests([(held, state.hexdigest())])

    def _digests(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.binary()), pa.array([row[1] for row in rows], pa.string())], ["whole", "ends_sha256"])

    blocks = sequences.select("whole", "conv_id").repartitionByRange("whole", "conv_id").sortWithinPartitions("whole", "conv_id").mapInArrow(join, "whole binary, first long, ids string")
    return blocks.repartition("whole").sortWithinPartitions("whole", "first").mapInArrow(digest, "whole binary, ends_sha256 string")


class SparseTable:
    """Least value of any stretch, from the least values of all stretches of 1, 2, 4, ... places."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            below, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Least value from first to last, both included."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for number in np.unique(level):
            own = level == number
            values = self.levels[number]
            out[own] = np.minimum(values[first[own]], values[last[own] + 1 - (1 << int(number))])
        return out

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row of the stretch around row `at` in which every row has `depth` in common with the one before."""
        left, right, rows = at.copy(), at.copy(), len(self.levels[0])
        for number, values in reversed(list(enumerate(self.levels))):
            step = 1 << number
            # Row r joins its left neighbour if the value at r reaches the depth.
            start = left - step + 1
            fits = start > 0
            fits[fits] = values[start[fits]] >= depth[fits]
            left[fits] -= step
            fits = right + step < rows
            fits[fits] = values[right[fits] + 1] >= depth[fits]
            right[fits] += step
        return left, right


def common_turns(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Turns that each row but the first begins with like the row before."""
    sizes = np.minimum(lengths[:-1], lengths[1:])
    place = spread(np.zeros(len(sizes), np.int64), sizes)
    same = codes[np.repeat(starts[:-1], sizes) + place] == codes[np.repeat(starts[1:], sizes) + place]
    common, pair = sizes.copy(), np.repeat(np.arange(len(sizes)), sizes)
    np.minimum.at(common, pair[~same], place[~same])
    return common


def _nodes(table: pa.Table, common_before: int, continued: bool) -> dict[str, np.ndarray | pa.Array]:
    """Figures of every beginning in one range; common_before: turns that the first row shares with the range before, -1 without one."""
    whole_codes = b"".join(table["codes"].to_pylist())
    codes = np.frombuffer(whole_codes, f"V{CODE_BYTES}")
    lengths = table["words"].combine_chunks().value_lengths().to_numpy(False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    rows = len(lengths)
    halves = np.frombuffer(whole_codes, np.uint64).reshape(-1, 2)
    place = spread(np.ones(rows, np.int64), lengths).astype(np.uint64)
    # A beginning's two hashes: its turns' digests, each bound to its place, joined by exclusive or.
    rolling = [np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(mix(halves[:, side] ^ mix(place + np.uint64(side << 32))))]) for side in (0, 1)]
    words = np.concatenate([[0], np.cumsum(table["words"].combine_chunks().flatten().to_numpy(False).astype(np.int64))])

    common = np.concatenate([[common_before], common_turns(codes, starts, lengths)]).astype(np.int64)
    lcp = SparseTable(common)
    extended = np.concatenate([[continued], common[1:] == lengths[:-1]]).astype(np.int64)
    copies, ids = table["n_copies"].to_numpy(), table["conv_id"].to_numpy()
    total = words[starts + lengths] - words[starts]
    own = words[starts + lengths] - words[starts + np.maximum(common, 0)]

    def running(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])

    # Beginnings are looked for where they first occur; those of the first row may come from the range before.
    least = np.concatenate([[0], common[1:] + 1])
    at = np.repeat(np.arange(rows), lengths - least + 1)
    depth = spread(least, lengths - least + 1)
    left, right = lcp.extents(at, depth)
    goes_on = (left == 0) & (common_before >= depth)
    first = left + ~goes_on  # the first row whose neighbour before has this beginning too
    so_far = np.where(depth > 0, words[starts[left] + np.maximum(depth - 1, 0)] - words[starts[left]], 0)

    def between(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
        sums = running(values)
        return sums[right + 1] - sums[begin]

    n_convs = between(copies, left)
    branching = np.sort(common * rows + np.arange(rows))
    n_children = np.searchsorted(branching, depth * rows + right, "right") - np.searchsorted(branching, depth * rows + first) + (~goes_on & (lengths[left] > depth))
    nodes_words = between(own, first) + np.where(goes_on, 0, total[left] - so_far)
    end = starts[left] + depth
    above = np.maximum(end - 1, starts[left])
    out = {
        "depth": depth,
        "conv_id": SparseTable(ids).least(left, right),
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": right - left + 1 - between(extended, first),
        "saved_tokens": between(copies * total, left) - n_convs * so_far - nodes_words,
    }
    for side, hashes in enumerate(rolling):
        out[f"node{side}"] = (hashes[end] ^ hashes[starts[left]]).view(np.int64)
        out[f"above{side}"] = (hashes[above] ^ hashes[starts[left]]).view(np.int64)
    # Where a conversation ends here, it is the interval's first row.
    out["whole"] = table["whole"].combine_chunks().take(pa.array(left, mask=lengths[left] != depth))
    return out


NODE_FIELDS = ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "node0", "above0", "node1", "above1")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of conversations, from the empty one (depth 0) on.

    turns: conv_id, turn, role and text.  Turns are ordered by number, NULL first,
    and those with one number by their content; repeated rows are turns of their
    own.  NULL roles and texts are empty ones; turns without conv_id are left out.
    conversations: further conv_id that count even without turns.  No conversation
    gives no row.

    Columns: conv_id (the smallest that begins so), depth (turns), parent_conv_id (that
    of the beginning one turn shorter), n_convs, n_children, n_leaves (beginnings from
    here on that nothing continues), saved_tokens (words that need not be repeated if
    conversations share all beginnings from here on), ends_sha256 (of the conv_ids
    that end here).  A task holds 28 bytes for each turn of a conversation, and no texts.
    """
    spark = turns.sparkSession
    shared_folder(spark)
    sequences = turn_sequences(turns, conversations).checkpoint()
    distinct = sequences.groupBy("codes", "words", "whole").agg(F.min("conv_id").cast("long").alias("conv_id"), F.count("*").alias("n_copies"))
    ranges = distinct.repartitionByRange("codes").sortWithinPartitions("codes").withColumn("range", F.spark_partition_id()).checkpoint()

    borders = ranges.groupBy("range").agg(F.min("codes").alias("first"), F.max("codes").alias("last")).repartition(1).sortWithinPartitions("range")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                common = -1
                if last is not None:
                    lengths = np.array([len(last), len(row["first"])]) // CODE_BYTES
                    common = int(common_turns(np.frombuffer(last + row["first"], f"V{CODE_BYTES}"), np.cumsum(lengths) - lengths, lengths)[0])
                out.append((row["range"], common, last is not None and common * CODE_BYTES == len(last)))
                last = row["last"]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], ["range", "common", "continued"])

    # Two small values for each range.
    before = {row["range"]: (row["common"], row["continued"]) for row in borders.mapInArrow(meet, "range long, common long, continued boolean").collect()}

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if found:
            nodes = _nodes(pa.Table.from_batches(found), *before[found[0]["range"][0].as_py()])
            batch = pa.RecordBatch.from_arrays([*(pa.array(nodes[name], pa.int64()) for name in NODE_FIELDS), nodes["whole"]], [*NODE_FIELDS, "whole"])
            for start in range(0, batch.num_rows, ROWS_OUT):
                yield batch.slice(start, ROWS_OUT)

    parts = ranges.mapInArrow(figures, ", ".join(f"{name} long" for name in NODE_FIELDS) + ", whole binary")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = parts.groupBy("depth", "node0", "node1", "above0", "above1").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("whole").alias("whole")).checkpoint()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node0").alias("above0"), F.col("node1").alias("above1"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(parents, ["depth", "above0", "above1"], "left").join(ends_digests(sequences), "whole", "left")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return named.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends)
