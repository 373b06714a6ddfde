"""Sharding by histogram sort: exact byte counts place the shard boundaries, then rows move once.

Rows are ordered by a 64-bit key whose upper bits hash the text and whose lower
bits hash the row's id.  The order is random but repeatable, and equal texts are
neighbours.  Each round counts the rows and bytes below candidate boundaries and
probes closer only where a boundary is still open.  Counts are grouped sums, so
no key, however frequent, meets in one task, and what a round returns to the
driver is bounded by the number of boundaries, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.texts import shared_folder

KEY_BITS = 64
#: Lower bits of the key, which tell copies of one text apart.
COPY_BITS = 24
#: Key bits that the first round looks at, and that each later one adds.
FIRST_BITS, MORE_BITS = 12, 6


def sort_key(id_: Column, text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    copies = (1 << COPY_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~copies)).bitwiseOR(F.xxhash64(id_, text).bitwiseAND(F.lit(copies)))


def find_boundaries(keys: DataFrame, parts: int, tolerance: float) -> list[tuple[int, int]]:
    """Keys that cut `keys` (key, size) into `parts` of near-equal size, each with the number of rows below it.

    A boundary is settled once the span of keys that holds it has no more than
    `tolerance` of a part's size, or one row; the nearer end of the span is taken.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    goals = [total * part // parts for part in range(1, parts)]
    settled: list[tuple[int, int]] = []
    # Open spans by their leading key bits: size and rows below the span, goals inside it.
    spans: dict[int, tuple[int, int, list[int]]] = {0: (0, 0, goals)} if goals else {}
    bits = 0
    while spans:
        more = MORE_BITS if bits else FIRST_BITS
        inside = keys.where(F.shiftright("key", KEY_BITS - bits).isin(list(spans))) if bits else keys
        bits = min(KEY_BITS, bits + more)
        probe = F.shiftright("key", KEY_BITS - bits) if bits < KEY_BITS else F.col("key")
        counts = inside.groupBy(probe.alias("probe")).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
        closer: dict[int, tuple[int, int, list[int]]] = {}
        below: dict[int, tuple[int, int]] = {span: (size, rows) for span, (size, rows, _) in spans.items()}
        for probe, size, rows in sorted(map(tuple, counts)):
            span = probe >> more if bits > FIRST_BITS else 0
            size_below, rows_below = below[span]
            held = [goal for goal in spans[span][2] if size_below <= goal < size_below + size]
            if held and rows > 1 and size > tolerance * total / parts and bits < KEY_BITS:
                closer[probe] = (size_below, rows_below, held)
            else:
                for goal in held:
                    after = 2 * (goal - size_below) > size
                    settled.append((probe + after << KEY_BITS - bits, rows_below + after * rows))
            below[span] = (size_below + size, rows_below + rows)
        spans = closer
    return sorted(settled)


def shard_by_bytes(docs: DataFrame, shards: int, ranges_per_shard: int = 4, tolerance: float = 0.001, row_overhead: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every input column with `size`, `shard` and `slot`, which replace columns of those names.

    size: UTF-8 bytes of the text (none for NULL) plus `row_overhead`.  Shards
    0 to `shards` - 1 hold near-equal bytes; a shard's slots count from 0
    without gaps, in key order.  A shard consists of `ranges_per_shard` ranges of
    keys, each numbered by one task, so raise it until a range fits a task.
    NULL ids and repeated rows are rows like any others; an empty table stays empty.
    """
    shared_folder(docs.sparkSession)
    keyed = docs.drop("size", "shard", "slot").withColumns({
        "size": F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + row_overhead,
        "__key": sort_key(F.col(id_column), F.col(text_column)),
    })
    keys = keyed.select(F.col("__key").alias("key"), "size").checkpoint()
    cuts = find_boundaries(keys, shards * ranges_per_shard, tolerance)

    def place(first: int, last: int) -> Column:
        """Range of a row's key, by binary search over the boundaries."""
        if first == last:
            return F.lit(first)
        middle = (first + last) // 2
        if cuts[middle][0] >= 1 << KEY_BITS - 1:  # beyond the largest key
            return place(first, middle)
        return F.when(F.col("__key") < cuts[middle][0], place(first, middle)).otherwise(place(middle + 1, last))

    firsts = [0, *(rows for _, rows in cuts)]
    offsets = [rows - firsts[part - part % ranges_per_shard] for part, rows in enumerate(firsts)]
    in_order = Window.partitionBy("__range").orderBy("__key", id_column)
    return (
        keyed.withColumn("__range", place(0, len(cuts)))
        .withColumn("slot", F.row_number().over(in_order) - 1 + F.element_at(F.array(*(F.lit(offset).cast("long") for offset in offsets)), F.col("__range") + 1))
        .withColumn("shard", F.floor(F.col("__range") / ranges_per_shard).cast("int"))
        .drop("__key", "__range")
    )
