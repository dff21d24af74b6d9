"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a hash key. Instead of sampling, the bytes below candidate
boundaries are counted exactly: a histogram over coarse key ranges shows in which
range each boundary falls, and only those ranges are divided further until every
boundary is within tolerance. Then the rows move once, straight to their place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Key bits that each round of counting adds.
ROUND_BITS = 10
KEY_BITS = 62
#: The leading ones, which depend on the text alone.
TEXT_BITS = 31
#: Allowed distance of a boundary from its place, as a share of a shard.
TOLERANCE = 0.001
#: Rows that are numbered together, about.
CELL_ROWS = 20_000


def into_shards(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", tolerance: float = TOLERANCE
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus one), ``shard`` and ``slot``.

    Shards are numbered from 0 and hold nearly the same sum of sizes; slots
    number the rows of a shard from 0 without gaps. Equal texts follow each
    other, in random order of ids, and may lie on both sides of a boundary. Null
    texts have size 1. Rows equal in id and text cannot be told apart and stay in
    one shard. All columns are kept; the three added ones replace columns of
    their name.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 1
    keyed = docs.withColumns({"size": size, "_key": sort_key(id_col, text_col)})
    keys = keyed.select("_key", "size").checkpoint()
    boundaries = _boundaries(keys, shards, tolerance)
    shard = sum(((F.col("_key") >= x).cast("int") for x in boundaries), F.lit(0))
    celled = _cells(keys)
    counts = celled(keys).groupBy(shard.alias("shard"), "_cell").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("_cell")) - F.col("rows")
    starts = counts.select("shard", "_cell", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_key")) - 1
    numbered = celled(keyed).withColumn("shard", shard).withColumn("_place", place)
    return (
        numbered.join(starts, ["shard", "_cell"])
        .withColumn("slot", (F.col("_before") + F.col("_place")).cast("bigint"))
        .select(*(c for c in docs.columns if c not in ("size", "shard", "slot")), "size", "shard", "slot")
    )


def sort_key(id_col: str, text_col: str) -> Column:
    """A hash of the text, followed by one of id and text."""
    high = F.shiftrightunsigned(F.xxhash64(F.col(text_col)), 64 - TEXT_BITS)
    low = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - KEY_BITS + TEXT_BITS)
    return F.shiftleft(high, KEY_BITS - TEXT_BITS).bitwiseOR(low)


def _cells(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``_cell``, a range of keys with about CELL_ROWS rows at most, in the order of the keys.

    Leading key bits depend on the text alone, so all copies of a text share them. Ranges with far more rows than
    others are therefore divided down to bits that depend on the id. There is at most one such range for
    every four times CELL_ROWS rows, of 16 bytes each, so their list is small enough to broadcast.
    """
    bits = (keys.count() // CELL_ROWS).bit_length()
    depth = min(KEY_BITS, TEXT_BITS + bits)
    wide = F.shiftrightunsigned("_key", KEY_BITS - bits).alias("_wide")
    crowded = keys.groupBy(wide).agg(F.count("*").alias("rows")).where(F.col("rows") > 4 * CELL_ROWS)
    crowded = crowded.select("_wide", F.lit(True).alias("_crowded")).checkpoint()
    cell = F.when(F.col("_crowded"), F.shiftrightunsigned("_key", KEY_BITS - depth)).otherwise(F.shiftleft("_wide", depth - bits))
    return lambda rows: rows.withColumn("_wide", wide).join(F.broadcast(crowded), "_wide", "left").withColumn("_cell", cell)


def _boundaries(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The keys at which shards 1, 2, ... begin."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / shards for i in range(1, shards)]
    ranges = [(0, 0)] * len(targets)  # the first key of each boundary's range, and the bytes below it
    bits = 0
    while bits < KEY_BITS:
        width = KEY_BITS - bits
        bits = min(KEY_BITS, bits + ROUND_BITS)
        open_ranges = sorted({first >> width for first, _ in ranges})
        counted = (
            keys.where(F.shiftrightunsigned("_key", width).isin(open_ranges))
            .groupBy(F.shiftrightunsigned("_key", KEY_BITS - bits).alias("part"))
            .agg(F.sum("size").alias("bytes"))
            .orderBy("part")
            .collect()
        )
        within: dict[int, list[tuple[int, int]]] = {}
        for part, size in counted:
            within.setdefault(part >> (width - KEY_BITS + bits), []).append((part, size))
        largest = 0.0
        for i, (target, (first, below)) in enumerate(zip(targets, ranges, strict=True)):
            for part, size in within.get(first >> width, []):
                first = part << (KEY_BITS - bits)
                if below + size > target:
                    break
                below += size
            ranges[i] = first, below
            largest = max(largest, target - below)
        if largest <= tolerance * total / shards:
            break
    return [first for first, _ in ranges]
