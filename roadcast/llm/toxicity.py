"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Every word of a text counts, and where a script has no spaces every pair of
characters.  Prose shares most of its words whatever its tone, so a term's TF-IDF
weight is scaled by how surely the labels depend on it; no term is left out.  How
many documents hold each is counted over the whole corpus.

The nearest examples are exact, though a text is not compared with all of every
example.  Similar examples form blocks, and the index knows each term's largest
weight in each block.  Terms are added up in the order of what they can still
contribute, until the rest cannot matter much; an example is compared in full only
if its block's bound on the rest could lift it among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.texts import in_pieces, mix, spread, utf8

#: Bytes that words consist of: letters and digits, and all of characters beyond ASCII.
IN_WORD = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
#: First two bytes of characters of scripts without spaces: Thai to Myanmar, Khmer, and Japanese, Chinese and Korean.
UNSPACED = [(0xE0B8, 0xE181), (0xE19E, 0xE19F), (0xE381, 0xED9F)]
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15
#: A term with this chi-squared value between presence and label has a quarter of its full weight.
HALF_SURE = 20
#: Terms that at least one example in so many holds are kept as full rows of weights.
COMMON = 16
#: Blocks of similar examples.
BLOCKS = 16
#: Cosine that the terms which are not added up for every example may contribute at most.
SLACK = 0.01
#: Texts whose common terms are multiplied with all examples at a time; more of them read the examples' weights less often.
TEXTS_AT_ONCE = 64
#: Values in a group, of which only the largest is looked at first when searching for the largest of all.
GROUP = 64
#: Bytes of text whose terms are hashed at a time; hashing takes about 50 times as many.
HASHED_AT_ONCE = 500_000
#: Weights that are put in order at a time.
TERMS_AT_ONCE = 500_000
#: Votes that the share of toxic examples has beside those of the nearest ones: few or distant neighbours prove little.
PRIOR_VOTES = 1.0


def powers(base: int, size: int) -> np.ndarray:
    """`base` to the powers 1 to `size`, as products of far and near ones: those do not wait for each other."""
    near = np.cumprod(np.full(1024, base, np.uint64))
    far = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size // 1024, near[-1])]))
    return np.multiply.outer(far, near).ravel()[:size]


def term_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every term occurrence of some texts: its hash and its text's number."""
    data = np.frombuffer(b" ".join([*texts, b"  "]).lower(), np.uint8)
    cuts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False))
    alone = np.flatnonzero(data >= UNSPACED[0][0] >> 8)
    first_two = data[alone].astype(np.uint16) << 8 | data[alone + 1]
    alone = alone[np.any([(first_two >= low) & (first_two <= high) for low, high in UNSPACED], axis=0)]
    starts = np.concatenate([edges[::2], alone])
    rows = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(some, cuts))) for some in (edges[::2], alone)])
    ends = np.concatenate([edges[1::2], np.minimum(alone + 6, cuts[rows[len(edges) // 2 :] + 1] - 1)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)))])
    # Dividing by the power at its start makes a term's hash the same at every place.
    return mix((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), len(data))[starts]), rows


def into_groups(keys: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of some rows by key, and their places after the rows that each key's group has so far.

    `ends`, where the next row of each key goes, moves on.  Taking rows in portions
    sorts all of them by key without holding more than a portion twice.
    """
    # Short keys are put in order several times as fast.
    order = np.argsort(keys.astype(np.uint16) if len(ends) <= 1 << 16 else keys, kind="stable")
    at = np.flatnonzero(np.diff(keys[order], prepend=-1))
    own, sizes = keys[order[at]], np.diff(np.append(at, len(keys)))
    places = spread(ends[own], sizes)
    ends[own] += sizes
    return order, places


def largest(values: np.ndarray, nth: int) -> float:
    """The `nth` largest value.

    At least `nth` values reach the `nth` largest of the groups' maxima, so only those that do are put in order.
    """
    whole = len(values) // GROUP * GROUP
    if whole >= nth * GROUP:
        tops = values[:whole].reshape(GROUP, -1).max(axis=0)
        values = values[values >= np.partition(tops, -nth)[-nth]]
    return np.partition(values, -nth)[-nth]


class Vocabulary:
    """Terms in the order of their hashes."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.unique(codes.astype(np.uint64, copy=False))

    def count(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and number of occurrences, in that order, for the vocabulary's terms."""
        codes, rows = term_codes(texts)
        own, codes = np.unique(codes, return_inverse=True)
        terms = np.searchsorted(self.codes, own)
        found = terms < len(self.codes)
        found[found] = self.codes[terms[found]] == own[found]
        terms, known = terms[codes], found[codes]
        pairs, counts = np.unique(rows[known] * max(1, len(self.codes)) + terms[known], return_counts=True)
        return pairs // max(1, len(self.codes)), pairs % max(1, len(self.codes)), counts


@dataclass
class Examples:
    """Distinct example vectors by term, with the labels of the examples that have each."""

    vocabulary: Vocabulary
    weights: np.ndarray  # of each term: IDF by how surely labels depend on it
    starts: np.ndarray  # where each term's run in `holders` and `held` starts, and the last one's end
    holders: np.ndarray  # vectors that hold the term
    held: np.ndarray  # its weights there
    examples: np.ndarray  # examples that have the vector
    toxic: np.ndarray  # toxic ones among them
    named: np.ndarray  # smallest id among them
    prior: float

    def vectors(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
        """Weights of the terms of some texts, whose squares add up to 1 for each text."""
        values = (1 + np.log(counts)) * self.weights[terms]
        return (values / np.maximum(np.sqrt(np.bincount(rows, values**2, texts)), 1e-30)[rows]).astype(np.float32)


class BlockMaxIndex:
    """Finds the nearest examples of texts; each task builds it from the broadcast examples."""

    def __init__(self, examples: Examples):
        self.of, self.size = examples, len(examples.examples)
        holders_of = np.diff(examples.starts)
        often = np.flatnonzero(holders_of * COMMON >= self.size)
        self.common = np.full(len(holders_of), -1)
        self.common[often] = np.arange(len(often))
        self.full = np.zeros((len(often), self.size), np.float32)
        for row, term in enumerate(often):
            own = slice(examples.starts[term], examples.starts[term + 1])
            self.full[row, examples.holders[own]] = examples.held[own]
        # Rarer terms by example; the examples have them by term.
        sizes = np.zeros(self.size + 1, np.int64)
        for _, holders, _ in self._rarer():
            sizes[1:] += np.bincount(holders, minlength=self.size)
        self.own_starts = np.cumsum(sizes)
        self.own_terms, self.own_held = np.empty(self.own_starts[-1], np.int32), np.empty(self.own_starts[-1], np.float32)
        ends = self.own_starts[:-1].copy()
        for terms, holders, held in self._rarer():
            order, places = into_groups(holders, ends)
            self.own_terms[places], self.own_held[places] = terms[order], held[order]
        self.asked = np.zeros(len(holders_of), np.float32)

        self.block = self._blocks()
        self.most = np.zeros((len(holders_of), BLOCKS), np.float32)
        for terms, holders, held in self._rarer():
            np.maximum.at(self.most.ravel(), terms * BLOCKS + self.block[holders], held)
        self.most_of_all = self.most.max(axis=1)

    def _rarer(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Terms that have no full row, in portions: term, example and weight."""
        for start in range(0, len(self.of.holders), TERMS_AT_ONCE):
            stop = min(start + TERMS_AT_ONCE, len(self.of.holders))
            first, last = np.searchsorted(self.of.starts, [start, stop - 1], "right") - 1
            terms = np.repeat(np.arange(first, last + 1), np.diff(np.clip(self.of.starts[first : last + 2], start, stop)))
            rarer = self.common[terms] < 0
            yield terms[rarer], self.of.holders[start:stop][rarer], self.of.held[start:stop][rarer]

    def _blocks(self) -> np.ndarray:
        """Each example's block: that of the most similar of some examples spread over all."""
        leaders = np.linspace(0, self.size - 1, BLOCKS).astype(np.int64)
        likeness = self.full[:, leaders].T @ self.full
        for row, leader in zip(likeness, leaders):
            own = slice(self.own_starts[leader], self.own_starts[leader + 1])
            row += self._added(self.own_terms[own], self.own_held[own])
        return likeness.argmax(axis=0)

    def _added(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What some rarer terms contribute to a text's cosines with all examples."""
        if not len(terms):
            return np.zeros(self.size, np.float32)
        starts, ends = self.of.starts[terms], self.of.starts[terms + 1]
        runs = [slice(*run) for run in zip(starts.tolist(), ends.tolist())]
        shares = np.concatenate([self.of.held[run] for run in runs]) * np.repeat(weights, ends - starts)
        return np.bincount(np.concatenate([self.of.holders[run] for run in runs]), shares, self.size).astype(np.float32)

    def nearest(self, texts: list[bytes], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the nearest examples, best first, and their cosines, which are above 0."""
        rows, terms, counts = self.of.vocabulary.count(texts)
        weights = self.of.vectors(rows, terms, counts, len(texts))
        common = self.common[terms]
        rarer = np.flatnonzero(common < 0)
        # Rarer terms by text, those that can contribute most first, and what each and those after it can add.
        reach = weights[rarer] * self.most_of_all[terms[rarer]]
        order = np.lexsort((-reach, rows[rarer]))
        rarer, sums = rarer[order], np.concatenate([[0], np.cumsum(reach[order], dtype=np.float64)])
        ends = np.searchsorted(rows[rarer], np.arange(len(texts) + 1))
        added = sums[ends[rows[rarer] + 1]] - sums[:-1] > SLACK
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            stop = min(start + TEXTS_AT_ONCE, len(texts))
            asked = np.zeros((stop - start, len(self.full)), np.float32)
            own = np.flatnonzero((rows >= start) & (rows < stop) & (common >= 0))
            asked[rows[own] - start, common[own]] = weights[own]
            for text, cosines in zip(range(start, stop), asked @ self.full):
                own, first = rarer[ends[text] : ends[text + 1]], added[ends[text] : ends[text + 1]]
                cosines += self._added(terms[own[first]], weights[own[first]])
                yield self._best(cosines, terms[own[~first]], weights[own[~first]], most)

    def _best(self, cosines: np.ndarray, terms: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, given the cosines without the contributions of some terms."""
        least = largest(cosines, most) if self.size > most else 0
        bounds = weights @ self.most[terms]
        # Sums of many small numbers in another order differ a little.
        rows = np.flatnonzero(cosines >= least - 1e-5 - bounds.max(initial=0))
        rows = rows[cosines[rows] + bounds[self.block[rows]] >= least - 1e-5]
        self.asked[terms] = weights
        own = zip(self.own_starts[rows].tolist(), self.own_starts[rows + 1].tolist())
        found = cosines[rows] + np.array([self.own_held[a:b] @ self.asked.take(self.own_terms[a:b], mode="clip") for a, b in own], np.float32)
        self.asked[terms] = 0
        order = np.lexsort((rows, -found))[:most]
        order = order[found[order] > 0]
        return rows[order], found[order]

    def score(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic votes among the nearest examples, each weighing its squared cosine."""
        votes, share = cosines**2, self.of.toxic[rows] / self.of.examples[rows]
        return float((votes @ share + PRIOR_VOTES * self.of.prior) / (votes.sum() + PRIOR_VOTES))


def fit_examples(docs: DataFrame, labels: DataFrame, most_examples: int = 20_000, id_column: str = "doc_id", text_column: str = "text") -> Examples:
    """At most `most_examples` labelled rows (id, toxic 0 or 1), chosen by a hash of their ids.

    All terms of the examples are kept.  Labels without an id, a label or a
    document are left out; without any example every text scores 0.
    """
    told = labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)")
    sample = told.orderBy(F.xxhash64("id"), "id", "toxic").limit(most_examples)
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", HASHED_AT_ONCE):
            codes, rows = term_codes(utf8(batch["text"]))
            order = np.lexsort((codes, rows))
            codes, rows = codes[order], rows[order]
            at = np.flatnonzero(np.concatenate([np.ones(min(1, len(codes)), bool), (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])]))
            cuts = np.searchsorted(rows[at], np.arange(batch.num_rows + 1)).astype(np.int32)
            terms, counts = pa.array(codes[at].view(np.int64)), pa.array(np.diff(np.append(at, len(codes))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["toxic"], pa.ListArray.from_arrays(cuts, terms), pa.ListArray.from_arrays(cuts, counts)], ["id", "toxic", "terms", "counts"])

    examples = chosen.join(F.broadcast(sample), "id").mapInArrow(vectors, f"id {kind}, toxic int, terms array<long>, counts array<int>")
    same = examples.groupBy("terms", "counts").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toArrow()
    by_id = pc.sort_indices(same["id"]).to_numpy()
    n, toxic = (same[name].to_numpy().astype(np.int64) for name in ("n", "toxic"))
    total, prior = int(n.sum()), float(toxic.sum() / max(1, n.sum()))
    number = np.empty(len(by_id), np.int32)  # of each vector, in the order of their ids
    number[by_id] = np.arange(len(by_id))
    named = np.array(same["id"].take(by_id).to_pylist())
    batches = same.select(["terms", "counts"]).to_batches()
    del same
    vocabulary = Vocabulary(np.concatenate([np.zeros(0, np.uint64), *(np.unique(batch["terms"].flatten().to_numpy().view(np.uint64)) for batch in batches)]))
    size = len(vocabulary.codes)
    holding, bad, sizes = np.zeros(size), np.zeros(size), np.zeros(size + 1, np.int64)
    portions, first = [], 0
    while batches:
        # Each batch goes when its terms have become numbers, which take half the memory.
        batch = batches.pop(0)
        terms = np.searchsorted(vocabulary.codes, batch["terms"].flatten().to_numpy().view(np.uint64)).astype(np.int32)
        rows = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
        vectors = slice(first, first := first + batch.num_rows)
        holding += np.bincount(terms, n[vectors][rows], size)
        bad += np.bincount(terms, toxic[vectors][rows], size)
        sizes[1:] += np.bincount(terms, minlength=size)
        portions.append((number[vectors], batch["terms"].value_lengths().to_numpy().copy(), terms, batch["counts"].flatten().to_numpy().copy()))
        del batch

    def with_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents = np.zeros(size, np.int64), 0
        for batch in in_pieces(batches, "text", HASHED_AT_ONCE):
            held += np.bincount(vocabulary.count(utf8(batch["text"]))[1], minlength=size)
            documents += batch.num_rows
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, some)), pa.array(np.append(documents, held[some]))], ["term", "n"])

    found = chosen.mapInArrow(with_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(size + 1, np.int64)  # the last is the number of documents
    frequency[found["term"].to_numpy()] = found["n"].to_numpy()
    chi_squared = (bad - holding * prior) ** 2 / np.maximum(holding * prior * (1 - prior), 1e-9) * total / np.maximum(total - holding, 1)
    weights = (np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1) * (chi_squared / (chi_squared + HALF_SURE)) ** 2

    starts = np.cumsum(sizes)
    holders, held, ends = np.empty(starts[-1], np.int32), np.empty(starts[-1], np.float32), starts[:-1].copy()
    while portions:
        vectors, lengths, terms, counts = portions.pop()
        rows = np.repeat(np.arange(len(lengths)), lengths)
        values = (1 + np.log(counts)) * weights[terms]
        values = (values / np.maximum(np.sqrt(np.bincount(rows, values**2, len(lengths))), 1e-30)[rows]).astype(np.float32)
        order, places = into_groups(terms, ends)
        holders[places], held[places] = vectors[rows[order]], values[order]
    return Examples(vocabulary, weights, starts, holders, held, n[by_id], toxic[by_id], named, prior)


def score_toxicity(docs: DataFrame, examples: Examples, nearest: int = 25, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, score (0 to 1, higher: more likely toxic) and evidence (ids of the nearest examples) of every whole text.

    A text that shares no term with an example, as NULL and empty ones, scores as
    many as the examples' share of toxic ones.  Repeated rows give repeated results.
    """
    held = docs.sparkSession.sparkContext.broadcast(examples)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, index = held.value, None
        for batch in in_pieces(batches, "text", HASHED_AT_ONCE):
            # The index goes with its task: Spark keeps idle Python processes, which would hold theirs beside those at work.
            if index is None and len(own.examples):
                index = BlockMaxIndex(own)
            found = [(index.score(*near), own.named[near[0]].tolist()) for near in index.nearest(utf8(batch["text"]), nearest)] if index else [(own.prior, [])] * batch.num_rows
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([share for share, _ in found], pa.float64()), pa.array([ids for _, ids in found], pa.list_(batch["id"].type))], ["id", "score", "evidence"])

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(score, f"id {kind}, score double, evidence array<{kind}>").withColumnRenamed("id", id_column)
