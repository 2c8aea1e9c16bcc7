"""Row filters and row generation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest array built for one row while repeating rows: a count is first
# cut into chunks of this size, so memory per row stays bounded however
# large a count is.
REPEAT_CHUNK = 1024


def drop_null_rows(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any listed column is null."""
    return df.dropna(subset=list(cols))


def filter_all(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Keep rows passing every predicate (AND); pushed to the scan where possible."""
    out = df
    for p in predicates:
        out = out.where(p)
    return out


def _chunks(count: Column, label: str) -> Column:
    """``[(label, k), ...]`` with the ``k`` summing to ``count``, each at most the chunk size."""
    n = count.cast("long")
    starts = F.when(n > 0, F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / REPEAT_CHUNK).cast("long")))
    starts = F.coalesce(starts, F.array().cast("array<long>"))
    return F.transform(
        starts,
        lambda i: F.struct(
            F.lit(label).alias("label"),
            F.least(F.lit(REPEAT_CHUNK).cast("long"), n - i * REPEAT_CHUNK).cast("int").alias("k"),
        ),
    )


def repeat_labelled(df: DataFrame, counts: Sequence[tuple[str, Column]], out_col: str) -> DataFrame:
    """Emit each row once per unit of each count, labelled; counts of zero or below emit nothing.

    ``counts`` is ``[(label, count_column), ...]``; the output has ``out_col``
    holding the label. Both generators are narrow, so the expansion runs in
    the same stage as the scan.
    """
    parts = F.concat(*[_chunks(c, label) for label, c in counts])
    chunked = df.withColumn("__chunk", F.explode(parts))
    return chunked.withColumn(
        out_col, F.explode(F.array_repeat(F.col("__chunk.label"), F.col("__chunk.k")))
    ).drop("__chunk")
