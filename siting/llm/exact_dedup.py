"""Exact deduplication that keeps very frequent texts out of the shuffle."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siting.llm.staging import stage


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, digest, n_chars): SHA-256 of the text without ASCII white space, and its full length."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            digests = [hashlib.sha256(b"".join(t.encode("utf-8", "surrogatepass").split())).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(map(len, texts), pa.int64())],
                ["id", "digest", "n_chars"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(digest, f"id {rows.schema['id'].dataType.simpleString()}, digest binary, n_chars bigint")


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """At most `counters` digests, among them every one on more than 2 / (counters + 1) of all rows.

    Each task keeps a Misra-Gries summary of its rows. A summary undercounts a
    digest by at most the task's rows / (counters + 1), so summed counts above
    the same share of all rows are few and miss no digest twice as frequent.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        for batch in batches:
            for x in pc.value_counts(batch.column(0)).to_pylist():
                held[x["values"]] = held.get(x["values"], 0) + x["counts"]
            if len(held) > counters:
                cut = sorted(held.values(), reverse=True)[counters]
                held = {k: n - cut for k, n in held.items() if n > cut}
        yield pa.RecordBatch.from_arrays(
            [pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["digest", "n"]
        )

    least = digests.count() // (counters + 1)
    summaries = digests.select("digest").mapInArrow(summarise, "digest binary, n bigint")
    return summaries.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") > least).select("digest")


def mark_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 1024
) -> DataFrame:
    """One row per document saying which row of its group of equal texts stays.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty. The longest original text stays, then the smallest id.
    Returns the id, keep_id, group_size, kept and digest (binary).

    Frequent digests are found first. Their verified winners, `counters` rows
    at most, are broadcast, so their rows are marked where they are read; only
    the other digests are shuffled. Repeated ids each get a row. A null id
    counts as the largest, so such a row stays only if it alone is the longest
    or none of the longest has an id.
    """
    rows = stage(text_digests(docs, id_col, text_col), "digests")

    def winners(of: DataFrame) -> DataFrame:
        best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("id").isNull().alias("unknown"), F.col("id")))
        return of.groupBy("digest").agg(best["id"].alias("keep_id"), F.count("*").alias("group_size"))

    frequent = F.broadcast(stage(frequent_digests(rows, counters), "frequent"))
    heavy = F.broadcast(stage(winners(rows.join(frequent, "digest", "left_semi")), "winners"))
    light = rows.join(heavy, "digest", "left_anti")
    marked = rows.join(heavy, "digest").unionByName(light.join(winners(light), "digest"))
    return marked.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their exact copies, all columns kept.

    One text of each group stays, whatever its id is. Only equal texts that
    also share their id stay or go together.
    """
    dropped = mark_exact_copies(docs, id_col, text_col).where(~F.col("kept")).select(F.col(id_col).alias("id"), "digest")
    digest = F.unhex(F.sha2(F.translate(F.coalesce(f"d.{text_col}", F.lit("")), " \t\n\x0b\f\r", ""), 256))
    same = F.col(f"d.{id_col}").eqNullSafe(F.col("copy.id")) & (digest == F.col("copy.digest"))
    return docs.alias("d").join(dropped.alias("copy"), same, "left_anti")
