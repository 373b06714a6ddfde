"""Byte-level BPE: texts to token ids and back, with whole batches merged as matrices.

A text is cut by the vocabulary's split pattern and every distinct piece of a
task is encoded once.  Pieces of similar length form a padded matrix of token
ids; in each round every row merges its leftmost pair of lowest rank, and rows
without a mergeable pair leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from roadcast.llm.texts import in_pieces, mix, spread

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_MERGE = np.int32(2**31 - 1)
EMPTY = np.uint64(2**64 - 1)
#: Upper lengths of the matrices' length buckets; longer pieces merge over a heap, whose cost does not grow with the square of their length.
WIDTHS = (4, 8, 12, 16, 24, 32, 64)
#: Rows of a matrix, few enough for a processor's cache.
MATRIX_ROWS = 4096
#: Distinct pieces that a task remembers before it starts afresh.
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file with lines `<base64 token> <rank>`."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairTable:
    """Hash table from a pair of token ids to the id of their merged token."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, EMPTY)
        self.merged = np.full(1 << self.bits, NO_MERGE, np.int32)
        left = np.array(list(pairs), np.uint64).reshape(-1, 2)
        keys, values = left[:, 0] << np.uint64(32) | left[:, 1], np.array(list(pairs.values()), np.int32)
        self.steps = 0
        while len(keys):
            slots = self._slots(keys, self.steps)
            free = self.keys[slots] == EMPTY
            _, first = np.unique(slots, return_index=True)
            placed = np.zeros(len(keys), bool)
            placed[first] = free[first]
            self.keys[slots[placed]], self.merged[slots[placed]] = keys[placed], values[placed]
            keys, values = keys[~placed], values[~placed]
            self.steps += 1

    def _slots(self, keys: np.ndarray, step: int) -> np.ndarray:
        return ((mix(keys) >> np.uint64(64 - self.bits)).astype(np.int64) + step) & ((1 << self.bits) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair, or NO_MERGE; a negative id (padding) merges with nothing."""
        keys = (left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF)).ravel()
        slots = self._slots(keys, 0)
        held = self.keys[slots]
        out = np.where(held == keys, self.merged[slots], NO_MERGE)
        seeking = np.flatnonzero((held != keys) & (held != EMPTY))
        slots = slots[seeking]
        for _ in range(1, self.steps):
            slots = (slots + 1) & ((1 << self.bits) - 1)
            held = self.keys[slots]
            hit = held == keys[seeking]
            out[seeking[hit]] = self.merged[slots[hit]]
            going_on = ~hit & (held != EMPTY)
            seeking, slots = seeking[going_on], slots[going_on]
        return np.where((left < 0) | (right < 0), NO_MERGE, out.reshape(left.shape))


class BytePairEncoder:
    """Encodes pieces of text by merge ranks, as the ranks' own library would."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        self.merges = {
            (ranks[token[:cut]], ranks[token[cut:]]): rank
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = PairTable(self.merges)

    def encode(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece."""
        out: list[np.ndarray] = [self.byte_ids[:0]] * len(pieces)
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        buckets = np.searchsorted(WIDTHS, lengths)
        for bucket in np.unique(buckets):
            rows = np.flatnonzero(buckets == bucket)
            if bucket == len(WIDTHS):
                for row in rows:
                    out[row] = self._merge_long(pieces[row])
                continue
            for start in range(0, len(rows), MATRIX_ROWS):
                some = rows[start : start + MATRIX_ROWS]
                ids = np.full((len(some), WIDTHS[bucket]), -1, np.int32)
                ids[np.arange(WIDTHS[bucket]) < lengths[some, None]] = self.byte_ids[np.frombuffer(b"".join([pieces[row] for row in some.tolist()]), np.uint8)]
                for row, tokens in self._merge(ids, some):
                    out[row] = tokens
        return out

    def _merge(self, ids: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Merge in rounds; rows leave, with their ids, once nothing in them merges."""
        found = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = found.argmin(axis=1)
            every = np.arange(len(rows))
            merged = found[every, at]
            done = merged == NO_MERGE
            if done.any():
                counts = (ids[done] >= 0).sum(axis=1)
                for row, tokens, count in zip(rows[done].tolist(), ids[done], counts.tolist()):
                    yield row, tokens[:count]
                ids, found, rows, at, merged = ids[~done], found[~done], rows[~done], at[~done], merged[~done]
                every = np.arange(len(rows))
                if not len(rows):
                    return
            ids[every, at] = merged
            columns = np.arange(ids.shape[1] - 1)
            shifted = np.where(columns > at[:, None], ids[:, 1:], ids[:, :-1])
            ids = np.concatenate([shifted, np.full((len(rows), 1), -1, np.int32)], axis=1)
            found[:, :-1] = np.where(columns[:-1] > at[:, None], found[:, 1:], found[:, :-1])
            found[:, -1] = NO_MERGE
            inner = at > 0
            found[every[inner], at[inner] - 1] = self.pairs.find(ids[every[inner], at[inner] - 1], merged[inner])
            found[every, at] = self.pairs.find(merged, ids[every, at + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, lowest rank first and leftmost among equals."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            rank = self.merges.get((ids[left], ids[right]))
            if rank is not None:
                heapq.heappush(heap, (rank, left, ids[left], ids[right]))

        for at in range(size - 1):
            offer(at, at + 1)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            then = after[at]
            if ids[at] != left or then >= size or ids[then] != right:
                continue
            ids[at], ids[then], after[at] = rank, -1, after[then]
            if after[at] < size:
                before[after[at]] = at
                offer(at, after[at])
            if before[at] >= 0:
                offer(before[at], at)
        return np.array([token for token in ids if token >= 0], np.int32)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text: the id column and `tokens` array<int>.

    NULL and empty texts have no tokens.  Every input row gives one output
    row, repeated rows included; other columns are not read.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(ranks, pattern))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder.value
        cut = regex.compile(own.pattern).findall
        known: dict[str, int] = {}
        tokens, starts, lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in in_pieces(batches, "text"):
            if len(known) > REMEMBERED:
                known, tokens, starts, lengths = {}, tokens[:0], starts[:0], lengths[:0]
            pieces: list[str] = []
            counts = []
            for text in batch["text"].to_pylist():
                found = cut(text) if text else []
                counts.append(len(found))
                pieces += found
            if new := list(set(pieces).difference(known)):
                encoded = own.encode([piece.encode() for piece in new])
                more = np.array([len(ids) for ids in encoded], np.int64)
                known.update(zip(new, range(len(known), len(known) + len(new))))
                starts = np.concatenate([starts, len(tokens) + np.cumsum(more) - more])
                lengths, tokens = np.concatenate([lengths, more]), np.concatenate([tokens, *encoded])
            at = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
            ids = tokens[spread(starts[at], lengths[at])]
            ends = np.concatenate([[0], np.cumsum(lengths[at])])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))], ["id", "tokens"])

    chosen = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(encode, f"id {kind}, tokens array<int>").withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", tokens_column: str = "tokens") -> DataFrame:
    """Bytes of each token sequence: every input column and `decoded` binary, which replaces a column of that name.

    No tokens, or NULL, decode to no bytes; an id outside the vocabulary fails.
    """
    by_id = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    sizes = np.array([len(token) for token in by_id], np.int64)
    table = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(by_id), np.uint8), np.cumsum(sizes) - sizes, sizes))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts, sizes = table.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = part[tokens_column]
                ids = lists.flatten().to_numpy(False)
                if len(ids) and ids.min() < 0:
                    raise IndexError(f"{ids.min()} is no token id")
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])
                # A NULL list has no tokens, so its text ends where it starts.
                offsets = ends[np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(False))])]
                texts = data[spread(starts[ids], sizes[ids])]
                decoded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(texts)])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded.cast(pa.binary())], [*part.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema.fields)
    return kept.mapInArrow(decode, f"{schema}, decoded binary")
