"""Mixing sources to target shares: whole epochs first, then a weighted sample of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siting.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A cheap quality weight from 0.1 to 1: the share of letters and white space in the text."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.greatest(F.lit(0.1), 1 - F.coalesce(other / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)))


def source_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add target to rows (source, source_size, weight): shares of `budget` by weight.

    No target exceeds `max_epochs` times its source's size; what is cut off is
    shared among the others by weight until none is above. Each pass is one
    aggregate over the sources, and passes end when no further source is cut.
    """
    most = F.col("source_size") * max_epochs
    per_weight = None
    while True:
        cut = F.lit(False) if per_weight is None else most <= F.col("weight") * per_weight
        spent, weight = sources.agg(F.sum(F.when(cut, most)), F.sum(F.when(~cut, F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", most.cast("double"))
        following = (budget - (spent or 0)) / weight
        if per_weight is not None and following <= per_weight * (1 + 1e-12):
            return sources.withColumn("target", F.least(most, F.col("weight") * per_weight).cast("double"))
        per_weight = following


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 11,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: id, source, size, source_size, target, copies.

    The budget is `share` times all sizes, split between the sources by
    `weights` (source, weight; a null source is a source). Every document is
    taken once for each whole epoch in its source's target. For the rest of the
    target, documents are drawn by keys u ** (1 / quality), largest first, up
    to the summed size nearest to it; u is a hash of id and `seed`, so reruns
    agree. Keys fall into 4,096 buckets, and only a bucket is ever sorted as
    one, which keeps a dominant source out of a single task. Empty documents
    follow the epochs alone. Repeated ids count as separate documents.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + 0.5) / float(2**53)
    rows = stage(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.cast("long").alias("size"),
            F.pow(uniform, 1 / quality).alias("key"),
        ).withColumn("bucket", F.floor(F.col("key") * _BUCKETS)),
        "mix",
    )
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    sizes = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = sizes.join(
        weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source"))
    ).drop("_source")
    sources = stage(weighed, "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = source_targets(sources, share * total, max_epochs)

    higher = Window.partitionBy("source").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select(
        F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
        F.coalesce(F.sum("size").over(higher), F.lit(0)).alias("start"),
    )
    starts = starts.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source", "weight")

    earlier = Window.partitionBy("source", "bucket").orderBy(F.desc("key"), "id")
    summed = rows.withColumn("upto", F.sum("size").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    joined = summed.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    middle = F.col("start") + F.col("upto") - F.col("size") / 2
    drawn = ((F.col("size") > 0) & (rest > 0) & (middle <= rest)).cast("int")
    return joined.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        (epochs + drawn).cast("int").alias("copies"),
    )


def cyclic_weights(sources: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """Weights repeated over the distinct sources in code-point order, null last; one row per source is ordered."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    choices = F.array(*(F.lit(float(w)) for w in weights))
    distinct = sources.select(F.col(source_col).alias("source")).distinct()
    return distinct.select("source", F.get(choices, place % len(weights)).alias("weight"))


def take_copies(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents, each repeated as often as `mixed` says.

    Rows that share an id, null included, are all taken as often as the one
    of them that is taken most.
    """
    taken = mixed.groupBy(F.col(id_col).alias("id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    joined = docs.alias("d").join(taken.alias("taken"), F.col(f"d.{id_col}").eqNullSafe(F.col("taken.id")))
    # As a struct, the row may have columns of any name.
    return joined.select(F.struct("d.*").alias("row"), F.explode(F.sequence(F.lit(1), F.col("taken.copies")))).select("row.*")
