"""Packing token sequences of a fixed length: best fit in each task, then among what is left over."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siting.llm.bpe import BpeFile, WordCache
from siting.llm.staging import stage

_UNITS_PER_GROUP = 50_000


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, largest items first, each into the fullest bin that holds it."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by room left
    rooms, made = 0, 0  # bit r of rooms: some bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = free[room].pop()
            if not free[room]:
                rooms &= ~(1 << room)
        else:
            room, b, made = capacity, made, made + 1
        bins[i], offsets[i] = b, capacity - room
        if room > size:
            free[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins, offsets


def _repack(rows: pd.DataFrame, capacity: int, first_bin: int) -> pd.DataFrame:
    """Pack whole units (bins of an earlier round) of `rows` into new bins."""
    units, member = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)
    sizes = np.zeros(len(units), np.int64)
    sizes[member] = rows["filled"].to_numpy()
    bins, offsets = best_fit(sizes, capacity)
    filled = np.bincount(bins, weights=sizes).astype(np.int64)
    return rows.assign(
        sequence_id=first_bin + bins[member], offset=rows["offset"].to_numpy() + offsets[member], filled=filled[bins[member]]
    )


def _merge(capacity: int, level: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    return lambda key, rows: _repack(rows, capacity, (level << 56) + (int(key[0]) << 32))


def cut_and_pack(
    docs: DataFrame, bpe: BpeFile, capacity: int, end_id: int, id_col: str, text_col: str, keep_ids: bool
) -> DataFrame:
    """Tokenize the documents and pack the pieces of each task among themselves."""
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, group = WordCache(bpe.encoding()), TaskContext.get().partitionId()
        tables, lengths = [], []
        for batch in batches:
            rows: list[tuple] = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = words.ids(text or "") + end
                pieces = -(-len(ids) // (4 * capacity))
                start = 0
                for k in range(pieces):
                    stop = len(ids) - 4 * capacity * (pieces - 1 - k)
                    part = ids[start:stop]
                    rows.append((i, k, start // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
                    start = stop
            columns = list(zip(*rows, strict=True)) or [()] * 6
            tables.append(
                pa.table(
                    {
                        "id": batch.column(0).take(pa.array(columns[0], pa.int64())),
                        "piece": pa.array(columns[1], pa.int32()),
                        "start": pa.array(columns[2], pa.int64()),
                        "length": pa.array(columns[3], pa.int64()),
                        "ids_crc32": pa.array(columns[4], pa.int64()),
                        "ids": pa.array(columns[5], pa.binary()),
                    }
                )
            )
            lengths.append(np.array(columns[3], np.int64))
        if not tables:
            return
        sizes = np.concatenate(lengths)
        bins, offsets = best_fit(sizes, capacity)
        filled = np.bincount(bins, weights=sizes).astype(np.int64) if len(sizes) else bins
        packed = pa.concat_tables(tables)
        for name, column in (("sequence_id", (group << 32) + bins), ("offset", offsets), ("filled", filled[bins])):
            packed = packed.append_column(name, pa.array(column, pa.int64()))
        yield from packed.to_batches(max_chunksize=5000)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        run,
        f"id {id_type}, piece int, start long, length long, ids_crc32 long, ids binary, sequence_id long, offset long, filled long",
    )


def pack_documents(
    docs: DataFrame,
    bpe: BpeFile,
    capacity: int = 1024,
    end_id: int = 2,
    full: float = 0.995,
    keep_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens; one row for each piece.

    A document is its token ids and `end_id`; null counts as empty, a document
    without text has `end_id` alone, and repeated rows are packed each. Only a
    document longer than `capacity` is cut, and then only its first piece may
    be shorter than that. Returns the id, piece, start, length, ids_crc32,
    sequence_id and offset, with `keep_ids` also ids (little-endian unsigned
    32-bit integers).

    Every task packs its own pieces by best fit. Bins filled to `full` are
    done. The others travel as single items to fewer and fewer tasks, which
    pack them again, until one task has them all or a round saves no bin. A
    bin holds at most `capacity` pieces and a task at most about 50,000 bins.
    """
    packed = stage(cut_and_pack(docs, bpe, capacity, end_id, id_col, text_col, keep_ids), "pieces")
    done, least, level, groups, before = [], int(capacity * full), 0, 0, None
    while True:
        under = packed.where(F.col("filled") < least)
        bins = round(under.agg(F.sum(F.col("length") / F.col("filled"))).first()[0] or 0)
        if bins < 2 or groups == 1 or (before and bins > 0.99 * before):
            done.append(packed)
            break
        done.append(packed.where(F.col("filled") >= least))
        level, groups, before = level + 1, -(-bins // _UNITS_PER_GROUP), bins
        group = F.pmod(F.xxhash64("sequence_id", F.lit(level)), F.lit(groups)).cast("int")
        merged = under.groupBy(group.alias("group")).applyInPandas(_merge(capacity, level), under.schema)
        packed = stage(merged, "pieces")
    packed = done[0]
    for more in done[1:]:
        packed = packed.unionByName(more)
    return packed.drop("filled", *([] if keep_ids else ["ids"])).withColumnRenamed("id", id_col)
