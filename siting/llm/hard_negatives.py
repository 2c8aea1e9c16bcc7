"""Hard negatives: for every anchor and positive, the most similar rows of another label just below the positive."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siting.llm.staging import stage

_ANCHORS = 2048  # of a group
_BLOCK = 2048  # rows whose scores are computed at once
_LONG = 2**63 - 1


def _matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """Components times `scale`, rounded down, one row a vector; shorter vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(values * scale)
    return out


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of whole-valued rows, exact; those beyond 64 bits take the largest or smallest value."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, width)
    if most < 2**53:
        kind = np.float32 if most < 2**24 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -_LONG, _LONG).astype(np.int64)


class _Group:
    """Anchors of one group and the best rows found for each of them and each slot of scores."""

    def __init__(self, keep: int, lowest: int):
        self.keep, self.lowest, self.anchors, self.vectors = keep, lowest, [], None
        self.found = np.zeros((4, 0), np.int64)  # anchor's place, slot, score, id

    def _prepare(self) -> None:
        """Join the anchors, all of which come before the first row."""
        ids, labels, vectors, limits = zip(*self.anchors, strict=True)
        self.ids, self.labels, limits = np.concatenate(ids), np.concatenate(labels), [p for part in limits for p in part]
        width = max(v.shape[1] for v in vectors)
        self.vectors = np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in vectors])
        self.limits, self.least = None, np.full((len(limits), 1), -_LONG)
        if limits[0] is not None:  # descending, padded with what no score is below
            self.limits = np.full((len(limits), max(map(len, limits))), -_LONG - 1)
            for k, row in enumerate(limits):
                self.limits[k, : len(row)] = row
                self.least[k] = min([-(-self.lowest * p // 100) for p in row if p >= 0], default=_LONG)

    def add_rows(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        if self.vectors is None:
            if not self.anchors:
                return
            self._prepare()
        scores = exact_products(self.vectors, vectors)
        same = self.labels[:, None] == labels
        if self.limits is None:
            fits = same & (self.ids[:, None] != ids) & (scores >= self.least)
        else:
            fits = ~same & (scores >= self.least) & (scores <= self.limits[:, :1])
        at, row = np.nonzero(fits)
        score = scores[at, row]
        slot = np.zeros(len(at), np.int64) if self.limits is None else (score[:, None] <= self.limits[at]).sum(1) - 1
        self.found = self._best(np.concatenate((self.found, np.stack((at, slot, score, ids[row]))), axis=1))
        if self.limits is None:  # a full slot's last score bounds what can still enter it
            at, counts = np.unique(self.found[0], return_counts=True)
            full = counts == self.keep
            self.least[at[full], 0] = self.found[2, (np.cumsum(counts) - 1)[full]]

    def _best(self, found: np.ndarray) -> np.ndarray:
        """The first `keep` of every anchor and slot, by score, then id."""
        found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
        new = np.ones(found.shape[1], bool)
        new[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        return found[:, np.arange(len(new)) - first < self.keep]

    def result(self) -> Iterator[pa.RecordBatch]:
        if self.found.shape[1]:
            columns = (self.ids[self.found[0]], *self.found[1:])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "score", "other_id"])


def _best_by_slot(rows: DataFrame, anchors: DataFrame, keep: int, scale: int, lowest: int = 0) -> DataFrame:
    """(anchor_id, slot, score, other_id): the best `keep` rows of every slot of an anchor.

    Anchors have a column limits. Null: one slot with the other rows of the
    anchor's label. Otherwise descending scores, which cut those of rows with
    other labels into slots, each up to its limit and above the next.

    Every group of anchors meets every group of rows in one task, a block at a
    time, and passes on only the best of each slot. Both the number of row
    groups and their size grow with the root of the table.
    """
    n_rows, n_anchors = rows.count(), anchors.count()
    row_groups, anchor_groups = max(1, math.ceil(math.sqrt(n_rows) / 32)), max(1, -(-n_anchors // _ANCHORS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    asking = anchors.select(own(anchor_groups).alias("g"), every(row_groups).alias("r"), F.lit(0).alias("turn"), "id", "label", "vector", "limits")
    asked = rows.select(
        every(anchor_groups).alias("g"), own(row_groups).alias("r"), F.lit(1).alias("turn"), "id", "label", "vector",
        F.lit(None).cast("array<long>").alias("limits"),
    )
    dealt = asking.unionByName(asked).repartition("g", "r").sortWithinPartitions("g", "r", "turn")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, _Group(keep, lowest)
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if start < end and key != tuple(keys[:2, start]):
                    yield from group.result()
                    key, group = tuple(keys[:2, start]), _Group(keep, lowest)
                for at in range(start, end, _BLOCK):
                    part = batch.slice(at, min(_BLOCK, end - at))
                    values = part.column(3).to_numpy(), part.column(4).to_numpy(), _matrix(part.column(5), scale)
                    if keys[2, start] == 0:
                        group.anchors.append((*values, part.column(6).to_pylist()))
                    else:
                        group.add_rows(*values)
        yield from group.result()

    found = dealt.mapInArrow(run, "anchor_id long, slot long, score long, other_id long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id"))
    return found.withColumn("place", place).where(F.col("place") <= keep)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    lowest: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors whose components are multiplied
    by `scale` and rounded down, so it is exact and the same on every machine.
    An anchor's positives are the `positives` best other rows of its label. For
    each, the negatives are the best `negatives` rows of other labels that score
    at most as much as the positive and at least `lowest` percent of it. Equal
    scores are ordered by id. A positive with a negative score has no negatives.

    The positives' scores cut all scores into disjoint slots. Every task keeps
    the best few rows of each slot, and the windows of all positives, which
    overlap, are read from the slots at and below each positive.

    Rows take no part if their id, label, vector or a component is null, or a
    component is not finite. Rows that repeat an id count as one. A shorter
    vector counts as if it ended in zeros.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    named = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    sound = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    one = sound.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("one"))
    sound = stage(one.select("id", "one.*"), "vectors")
    anchors = sound.where("is_anchor").drop("is_anchor")
    sound = sound.drop("is_anchor")

    nothing = F.lit(None).cast("array<long>")
    found = stage(_best_by_slot(sound, anchors.withColumn("limits", nothing), positives, scale), "positives")
    # At most `positives` rows an anchor, best first.
    limits = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("limits"))
    asking = anchors.join(limits, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    slots = _best_by_slot(sound, asking, negatives, scale, lowest)
    # At most `negatives` rows for each positive, all slots of an anchor in one descending row.
    entry = F.struct((-F.col("score")).alias("order"), F.col("other_id").alias("id"), "slot")
    merged = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))

    # A positive's own slot is the last one whose limit its score reaches, as it is for equal positives.
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    pairs = found.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = pairs.join(limits, "anchor_id").join(merged, "anchor_id")
    slot = F.size(F.filter("limits", lambda p: p >= F.col("positive_score"))) - 1
    upto = F.slice(F.filter("entries", lambda e: e["slot"] >= slot), 1, negatives)
    ranked = pairs.select("anchor_id", "positive_id", "positive_score", F.posexplode(upto).alias("place", "entry")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("entry.id").alias("negative_id"),
        "positive_score", (-F.col("entry.order")).alias("negative_score"),
    )
    return ranked.where(lowest * wide("positive_score") <= 100 * wide("negative_score"))
