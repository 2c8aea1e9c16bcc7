"""Column shaping: conform, rename, validate."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_columns(df: DataFrame, names: Iterable[str], dtype: T.DataType = T.StringType()) -> DataFrame:
    """Keep ``names`` in that order; absent columns become typed nulls and extras are dropped."""
    present = set(df.columns)
    return df.select(
        *[F.col(f"`{n}`") if n in present else F.lit(None).cast(dtype).alias(n) for n in names]
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    present = set(df.columns)
    return [n for n in names if n not in present]


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> DataFrame:
    """Raise ``ValueError`` naming the missing columns before any job runs."""
    missing = missing_columns(df, names)
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def select_renamed(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep, rename and order columns: ``{old: new}`` in output order."""
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in mapping.items()])


def union_tagged(parts: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Label each input with its key in column ``tag`` and concatenate, keeping duplicates."""
    tagged = [df.select(F.lit(label).alias(tag), "*") for label, df in parts.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
