"""Connected components of an edge table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siting.llm.staging import stage


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Rows (node, root) for every node of `edges` (a, b); root is the smallest node it reaches.

    Alternates two star steps until nothing changes: a node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones
    are. The number of steps grows with the logarithm of the longest chain.
    Each step is a staged table, so no state is held on the driver. Self links
    and nulls are ignored; an empty edge table gives an empty result.
    """
    current = stage(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        name,
    )
    seen = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select("b", "b").distinct()
            )
        seen = mark
        current = stage(_smaller_to_minimum(stage(_larger_to_minimum(current), name)), name)


def _larger_to_minimum(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    joined = both.join(least, F.col("a") == F.col("u")).where(F.col("b") > F.col("a"))
    return joined.select(F.col("b").alias("a"), F.least("m", "u").alias("b")).distinct()


def _smaller_to_minimum(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    joined = edges.join(least, F.col("a") == F.col("u")).where(F.col("b") != F.col("m"))
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("u", "m")).distinct()
