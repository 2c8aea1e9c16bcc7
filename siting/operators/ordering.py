"""Sorting and top-k with explicit null placement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A sort key is (column, direction, nulls) with direction "asc"/"desc" and
# nulls "first"/"last".
SortKey = tuple[str, str, str]


def sort_columns(keys: Sequence[SortKey]) -> list[Column]:
    out = []
    for name, direction, nulls in keys:
        c = F.col(f"`{name}`")
        if direction == "asc":
            out.append(c.asc_nulls_first() if nulls == "first" else c.asc_nulls_last())
        elif direction == "desc":
            out.append(c.desc_nulls_first() if nulls == "first" else c.desc_nulls_last())
        else:
            raise ValueError(f"unknown sort direction {direction!r}")
    return out


def sort_rows(df: DataFrame, keys: Sequence[SortKey]) -> DataFrame:
    """Global sort (range-partitioned) on one or more keys."""
    return df.orderBy(*sort_columns(keys))


def top_k(df: DataFrame, keys: Sequence[SortKey], n: int) -> DataFrame:
    """First ``n`` rows in key order; planned as a per-partition top-k merge (TakeOrderedAndProject)."""
    if n < 0:
        raise ValueError("n must not be negative")
    return df.orderBy(*sort_columns(keys)).limit(n)


def with_rank(df: DataFrame, keys: Sequence[SortKey], name: str) -> DataFrame:
    """Add each row's rank in key order as int column ``name``, from 1; equal keys share a rank.

    Rows go to range partitions, are ranked within each, and add the row
    counts of the partitions before, so no task sees the whole table.
    """
    order = sort_columns(keys)
    parts = df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()).checkpoint()
    counts = parts.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition, so the running sum over them is small.
    before = counts.alias("a").join(counts.alias("b"), F.col("b.__part") < F.col("a.__part"), "left")
    before = before.groupBy("a.__part").agg(F.coalesce(F.sum("b.__n"), F.lit(0)).alias("__before"))
    within = F.rank().over(Window.partitionBy("__part").orderBy(*order))
    ranked = parts.withColumn("__within", within).join(before, "__part")
    return ranked.select(*df.columns, (F.col("__before") + F.col("__within")).cast("int").alias(name))


def remaining_ascending(columns: Sequence[str], used: Sequence[str]) -> list[SortKey]:
    """Tie-breakers: every column not already a key, ascending, nulls first."""
    return [(c, "asc", "first") for c in columns if c not in set(used)]
