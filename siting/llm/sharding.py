"""Even shards of whole groups: the smallest capacity that a contiguous partition can have."""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siting.llm.staging import stage

_PLACE_BITS = 62
_FIRST_BITS = 12
_MORE_BITS = 6
_CELLS = 1024


class _Ranges:
    """Sizes of consecutive ranges of places, refined where a cut may fall.

    A range is (start, width in bits, size, whole): a whole one holds a single
    group and cannot be cut inside.
    """

    def __init__(self, ranges: list[tuple[int, int, int, bool]]):
        self.ranges = sorted(ranges)
        self.ends = [0]
        for r in self.ranges:
            self.ends.append(self.ends[-1] + r[2])

    def last_edge(self, reach: int) -> int:
        """The last range edge at a summed size of at most `reach`."""
        return self.ends[bisect_right(self.ends, reach) - 1]

    def shards(self, capacity: int, most: int, inside: bool) -> list[int] | None:
        """Greedy shard ends under `capacity`, or None when more than `most` are needed.

        With `inside`, a range that is not whole may be cut anywhere, which
        never needs more shards than the groups themselves do.
        """
        ends, at = [], 0
        while at < self.ends[-1]:
            reach = min(at + capacity, self.ends[-1])
            k = bisect_right(self.ends, reach) - 1
            after = reach if inside and k < len(self.ranges) and not self.ranges[k][3] else self.ends[k]
            if after <= at or len(ends) == most:
                return None
            ends.append(at := after)
        return ends

    def least_capacity(self, most: int, inside: bool) -> int:
        low, high = max(1, self.ends[-1] // most), max(1, self.ends[-1])
        while low < high:
            middle = (low + high) // 2
            if self.shards(middle, most, inside) is None:
                low = middle + 1
            else:
                high = middle
        return low

    def open_ranges(self, low: int, high: int, most: int) -> list[tuple[int, int, int, bool]]:
        """Ranges that a greedy cut may fall into for any capacity from `low` to `high`."""
        found, first, last = set(), 0, 0
        for _ in range(most):
            first, last = self.last_edge(first + low), min(last + high, self.ends[-1])
            a, b = bisect_right(self.ends, first) - 1, bisect_right(self.ends, last)
            found.update(r for r in self.ranges[a:b] if not r[3])
        return sorted(found)


def _measure(rows: DataFrame, bits: int) -> list[tuple[int, int, int, bool]]:
    start = F.shiftleft(F.shiftright("place", bits), bits)
    sums = rows.groupBy(start.alias("start")).agg(
        F.sum("size").alias("size"), (F.min("place") == F.max("place")).alias("whole")
    )
    return [(r["start"], bits, int(r["size"]), r["whole"]) for r in sums.collect()]


def balanced_cuts(rows: DataFrame, shards: int) -> tuple[list[int], list[int]]:
    """Groups that fill a shard alone, and the places at which the further shards begin.

    `rows` has place (from 0, equal in a group) and size (positive). Groups
    larger than an even share come first in the order, one shard each. The
    others stay ordered by place; the smallest capacity for which greedy
    filling needs no more than the remaining shards is found by binary search.
    The driver sees sums of ranges, 4,096 at first, and asks for finer ones
    only where a cut can fall, about 32 * shards**2 at most.
    """
    groups = rows.groupBy("place").agg(F.sum("size").alias("size"))
    total, alone = int(rows.agg(F.sum("size")).first()[0] or 0), []
    for r in groups.orderBy(F.desc("size"), "place").limit(shards).collect():
        if r["size"] * (shards - len(alone)) <= total:
            break
        alone.append(r["place"])
        total -= int(r["size"])
    rest, left = rows.where(~F.col("place").isin(alone)) if alone else rows, shards - len(alone)
    if not total:
        return alone, []
    known = _Ranges(_measure(rest, _PLACE_BITS - _FIRST_BITS))
    while True:
        low, high = known.least_capacity(left, True), known.least_capacity(left, False)
        todo = known.open_ranges(low, high, left) if low < high else []
        if not todo:
            break
        finer = []
        for bits in {r[1] for r in todo}:
            starts = [r[0] for r in todo if r[1] == bits]
            inside = rest.where(F.shiftleft(F.shiftright("place", bits), bits).isin(starts))
            finer += _measure(inside, max(0, bits - _MORE_BITS))
        known = _Ranges([r for r in known.ranges if r not in set(todo)] + finer)
    place_at = dict(zip(known.ends, (r[0] for r in known.ranges), strict=False))
    return alone, [0] + [place_at[end] for end in known.shards(high, left, False)[:-1]]


def assign_shards(docs: DataFrame, shards: int, group: Column, size: Column, id_col: str = "doc_id") -> DataFrame:
    """Add shard (0 to `shards` - 1) and slot (gapless from 0 in each shard) to every row.

    Rows with equal `group` share a shard, and shard sizes are as even as whole
    groups allow. `size` must be positive. A null group is a group of its own.
    Columns named shard or slot are replaced. Slots are counted in up to 1,024
    cells per shard, so no task numbers a whole shard.
    """
    place = F.shiftrightunsigned(F.xxhash64(group), 64 - _PLACE_BITS)
    placed = docs.drop("shard", "slot").withColumns(
        {"_place": place, "_size": size.cast("long"), "_cell": F.pmod(F.xxhash64(F.col(id_col), F.lit(7)), F.lit(_CELLS))}
    )
    narrow = stage(placed.select(F.col("_place").alias("place"), F.col("_size").alias("size"), F.col("_cell").alias("cell")), "places")
    alone, starts = balanced_cuts(narrow, shards)

    def shard_of(place: Column) -> Column:
        passed = reduce(lambda a, s: a + (place >= s).cast("int"), starts[1:], F.lit(len(alone)))
        return reduce(lambda other, k: F.when(place == alone[k], k).otherwise(other), range(len(alone)), passed).cast("int")

    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = narrow.groupBy(shard_of(F.col("place")).alias("shard"), F.col("cell").alias("_cell")).count()
    offsets = cells.select("shard", "_cell", F.coalesce(F.sum("count").over(before.orderBy("_cell")), F.lit(0)).alias("_first"))
    within = Window.partitionBy("shard", "_cell").orderBy(id_col)
    return (
        placed.withColumn("shard", shard_of(F.col("_place")))
        .withColumn("_nth", F.row_number().over(within))
        .join(F.broadcast(offsets), ["shard", "_cell"])  # at most 1,024 rows a shard
        .withColumn("slot", F.col("_first") + F.col("_nth") - 1)
        .drop("_place", "_size", "_cell", "_nth", "_first")
    )
