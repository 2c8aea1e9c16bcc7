"""Document fingerprints from content-defined chunks."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siting.llm.staging import stage

SHORTEST, NORMAL, LONGEST = 24, 64, 255
_STRICT, _LOOSE = np.uint16(0xFE00), np.uint16(0xF000)  # 1 in 128 before the normal length, 1 in 16 after it
_GEAR = np.random.default_rng(977).integers(0, 2**16, 256, dtype=np.uint16)
_ENTRY = 12  # hex digits of a chunk in a fingerprint: ten of its digest, two of its length


def _gear(data: np.ndarray) -> np.ndarray:
    """The 16-bit gear hash at every byte, which depends on the 16 bytes up to it."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint16(step)
    return h


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of `data`; boundaries follow the content, not the position."""
    h = _gear(np.frombuffer(data, np.uint8))
    loose = np.flatnonzero((h & _LOOSE) == 0) + 1
    strict = loose[(h[loose - 1] & _STRICT) == 0].tolist()
    loose = loose.tolist()
    ends, start, n = [], 0, len(data)
    while n - start > SHORTEST:
        k = bisect_left(strict, start + SHORTEST)
        if k < len(strict) and strict[k] < start + NORMAL:
            start = strict[k]
        else:
            k = bisect_left(loose, start + NORMAL)
            start = min(loose[k] if k < len(loose) else n, start + LONGEST, n)
        ends.append(start)
    if start < n:
        ends.append(n)
    return ends


def chunk_set(text: str) -> dict[int, int]:
    """Digest to length in bytes of each distinct chunk of the text."""
    data = text.encode("utf-8", "surrogatepass")
    chunks, start = {}, 0
    for end in chunk_ends(data) if data else ():
        chunks[xxhash.xxh3_64_intdigest(data[start:end]) >> 24] = end - start
        start = end
    return chunks


def fingerprint(chunks: dict[int, int]) -> str:
    """The chunk set as text: digest and length of each chunk in hex, in order of digest."""
    return "".join([f"{k << 8 | n:012x}" for k, n in sorted(chunks.items())])


def likeness(a: dict[int, int], b: dict[int, int]) -> float:
    """Containment: length of the shared chunks over that of the smaller set; two empty sets are alike."""
    if not a or not b:
        return float(not a and not b)
    shared = a.keys() & b.keys()
    return sum(a[k] for k in shared) / min(sum(a.values()), sum(b.values()))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, fingerprint): the chunk set of every whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(chunk_set(t or "")) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.string())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint string")
    return out.withColumnRenamed("id", id_col)


def map_with_next(
    docs: DataFrame,
    function: Callable[[Iterator[tuple[int, str, str]]], Iterator[dict]],
    schema: pa.Schema,
    id_col: str = "doc_id",
    text_col: str = "text",
    rows_per_block: int = 512,
) -> DataFrame:
    """Apply `function` to documents in descending order of their unique integer id, each with the next one's text.

    `function` gets an iterator of (id, text, next text) for a run of
    consecutive documents and yields one dict for each. The document after the
    last is the first; a single document follows itself. Null texts count as
    empty.

    Ids are cut into blocks of equal width, each about `rows_per_block` rows.
    The first document of a block also travels to the block before it, so every
    text is shuffled once, and one in `rows_per_block` twice.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    low, high, n = rows.select("id").agg(
        F.percentile_approx("id", 0.01, 1000), F.percentile_approx("id", 0.99, 1000), F.count("*")
    ).first()
    width = max(1, (high - low + 1) * rows_per_block // max(1, n)) if n else 1
    block = F.floor(F.col("id") / width).cast("long")
    heads = stage(rows.groupBy(block.alias("block")).agg(F.max("id").alias("head")), "heads")  # a row for each block
    before = F.lag("block").over(Window.orderBy(F.desc("block")))
    top, bottom = heads.agg(F.max("block"), F.min("block")).first()
    guests = heads.select("head", F.coalesce(before, F.lit(bottom)).alias("guest_of"), (F.col("block") == F.lit(top)).alias("wraps"))
    here = F.struct(block.alias("block"), F.lit(0).alias("turn"))
    there = F.struct(F.col("guest_of").alias("block"), F.lit(1).alias("turn"))
    places = F.when(F.col("head").isNull(), F.array(here)).otherwise(F.array(here, there))
    routed = (
        rows.join(guests, F.col("id") == F.col("head"), "left")
        .select("id", "text", F.explode(places).alias("at"))
        .select("at.block", "at.turn", "id", "text")
        .repartition("block")
        .sortWithinPartitions(F.desc("block"), "turn", F.desc("id"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> Iterator[tuple[int, str, str]]:
            held = None
            for batch in batches:
                for turn, i, text in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                    if held is not None:
                        yield (*held, text)
                    held = None if turn else (i, text)

        done: list[dict] = []
        for row in function(pairs()):
            done.append(row)
            if len(done) == 500:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema)

    from pyspark.sql.pandas.types import from_arrow_schema

    return routed.mapInArrow(run, from_arrow_schema(schema))
