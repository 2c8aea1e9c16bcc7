"""N-gram Jaccard join: documents linked by their shared word shingles, and the components of the links."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siting.llm.components import connected_components
from siting.llm.shingles import mix, shingle_sets
from siting.llm.staging import stage

ORDERS_PER_ROUND = 4
_MISS = 1e-12
_BLOCK = 1024
_COLUMNS = 4096


def rounds_for(similarity: float) -> int:
    """Rounds after which a pair at `similarity` stays unseen with a chance below 1e-12."""
    return math.ceil(math.log(_MISS) / math.log1p(-min(similarity**ORDERS_PER_ROUND, 1 - 1e-9)))


def first_token_keys(tokens: np.ndarray, rounds: int) -> np.ndarray:
    """One key a round: the first tokens of the set under the round's four global token orders, together."""
    rng = np.random.default_rng(61)
    factor = rng.integers(0, 2**31, rounds * ORDERS_PER_ROUND, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 2**32, rounds * ORDERS_PER_ROUND, dtype=np.uint32)
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    first = np.full(len(factor), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(first, (short[at : at + 2048, None] * factor + shift).min(axis=0), out=first)
    key = np.arange(rounds, dtype=np.uint64)
    for k in range(ORDERS_PER_ROUND):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + first[k::ORDERS_PER_ROUND])
    return key.view(np.int64)


def signature(tokens: np.ndarray) -> int:
    """A 64-bit hash of a token set."""
    return int(mix(tokens * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64).astype(np.int64))


def link_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it reaches by links of at least `percent` Jaccard similarity.

    Counts all intersections with matrix products over the tokens that occur
    in more than one set.
    """
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.diag(sizes).astype(np.float32)
    np.fill_diagonal(common, 0)
    for first in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    roots = np.arange(len(sets))
    while True:
        reached = np.where(linked, roots[None, :], len(sets)).min(axis=1)
        reached = np.minimum(reached, reached[reached])
        if (reached == roots).all():
            return roots
        roots = reached


def verified_links(routed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) of signatures that join each linked group within each (family, cell) of `routed`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                columns = [c.to_pylist() for c in batch.columns]
                sets = shingle_sets(columns[3], width)
                yield from zip(columns[0], columns[1], columns[2], sets, strict=True)

        for _, members in groupby(rows(), key=lambda r: r[:2]):
            # An id can come with several texts; only the text that the signature describes counts.
            found = {mark: tokens for _, _, mark, tokens in members if signature(tokens) == mark}
            if len(found) > 1:
                marks = np.array(list(found), np.int64)
                roots = marks[link_roots(list(found.values()), percent)]
                moved = roots != marks
                yield pa.RecordBatch.from_arrays([pa.array(marks[moved]), pa.array(roots[moved])], ["a", "b"])

    dealt = routed.repartition("family", "cell").sortWithinPartitions("family", "cell")
    return dealt.select("family", "cell", "mark", "text").mapInArrow(run, "a bigint, b bigint")


def ngram_components(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows (id, n_shingles, component_id, version, first) for all documents.

    A document's set holds its distinct `width`-word shingles (words between
    ASCII white space, A-Z in lower case; a shorter text is one shingle). Two
    documents link when their sets' Jaccard similarity is at least `percent`
    in 100. component_id is the smallest id reachable by links. Texts that are
    null or without words are linked with nothing. version is a hash of the
    text, which tells rows with a repeated id apart; first marks the document
    that stands for its component: the smallest id, then version. A null id
    counts as the largest; a component without any id has a null component_id.

    Equal sets are joined first and counted as one. In each round, four random
    global orders of all tokens are drawn, and documents stay candidates only
    if they share the first token under every one of the four. There are
    enough rounds that a linked pair is missed with a chance below 1e-12.
    Candidates form families; a family's texts meet in one task, in blocks of
    about 1,024, where every similarity is computed exactly. In a family of
    several blocks, a few members go to all blocks, and then every document
    that has not joined the family's largest component does.
    """
    rounds = rounds_for(percent / 100)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, marks, keys = [], [], []
            for tokens in shingle_sets(batch.column(1).to_pylist(), width):
                counts.append(len(tokens))
                marks.append(signature(tokens) if len(tokens) else None)
                keys.append(first_token_keys(tokens, rounds) if len(tokens) else None)
            found = [pa.array(counts, pa.int64()), pa.array(marks, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *found], ["id", "version", "n_shingles", "mark", "keys"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))
    id_type = rows.schema["id"].dataType.simpleString()
    described = stage(
        rows.mapInArrow(describe, f"id {id_type}, version bigint, n_shingles bigint, mark bigint, keys array<bigint>"), "shingles"
    )
    sets = described.where("mark IS NOT NULL").groupBy("mark").agg(F.min(F.struct(F.isnull("id").alias("unknown"), "id", "version", "keys")).alias("one"))
    sets = stage(sets.select("mark", "one.id", "one.version", "one.keys"), "sets")

    keyed = sets.select("mark", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("mark").alias("b"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(keyed.join(shared, "key").select(F.col("mark").alias("a"), "b"), "families")
    families = families.select(F.col("node").alias("mark"), F.col("root").alias("family"))
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    members = families.join(blocks, "family").join(sets.select("mark", F.col("id").alias("of"), "version"), "mark")
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("r.version") == F.col("m.version"))
    found = rows.alias("r").join(members.alias("m"), same)
    texts = stage(found.select("mark", "family", "blocks", "text"), "candidates")

    block = F.pmod(F.xxhash64("mark"), F.col("blocks"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("mark", F.lit(1)), F.col("blocks") * (_BLOCK // 8)) == 0)
    routed = texts.withColumn("cell", F.explode(F.when(pivot, everywhere).otherwise(F.array(block))))
    links = stage(verified_links(routed, width, percent), "links")

    large = texts.where("blocks > 1")
    if not large.isEmpty():
        links = stage(links.union(verified_links(left_out(large, links, block, everywhere), width, percent)), "links")

    linked = connected_components(links, "linked")
    root = F.coalesce(F.col("root"), F.col("mark"))
    of_set = sets.select("mark", "id", "version").join(linked, F.col("mark") == F.col("node"), "left")
    of_set = stage(of_set.select("mark", "id", "version", root.alias("root")), "roots")
    least = of_set.groupBy("root").agg(F.min(F.struct(F.isnull("id").alias("unknown"), "id", "version")).alias("least"))
    of_set = stage(of_set.join(least, "root").select("mark", "least"), "roots")
    is_least = F.col("id").eqNullSafe(F.col("least.id")) & (F.col("version") == F.col("least.version"))
    return described.join(of_set, "mark", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("least.id", "id").alias("component_id"), "version",
        (F.col("mark").isNull() | is_least).alias("first"),
    )


def left_out(large: DataFrame, links: DataFrame, block, everywhere) -> DataFrame:
    """Families of several blocks again, each block now with every member outside the largest component."""
    found = connected_components(links, "partial")
    placed = stage(
        large.select("mark", "family")
        .join(found, F.col("mark") == F.col("node"), "left")
        .select("mark", "family", F.coalesce("root", "mark").alias("part")),
        "partial",
    )
    parts = placed.groupBy("family", "part").count()
    main = parts.groupBy("family").agg(F.max(F.struct("count", "part"))["part"].alias("main"), F.sum("count").alias("n"))
    inside = parts.join(main, "family").where("part = main").select("family", "main", (F.col("n") - F.col("count")).alias("outside"))
    outside = placed.select("mark", "family", "part").join(inside, "family")
    rows = large.join(outside.drop("family"), "mark").where("outside > 0")
    groups = F.ceil(F.col("outside") / _BLOCK)
    all_groups = F.sequence(F.lit(0).cast("long"), groups - 1)
    own_group = F.array(F.pmod(F.xxhash64("mark", F.lit(2)), groups))
    asks = F.col("part") != F.col("main")
    as_member = rows.withColumn("b", F.explode(F.array(block))).withColumn("g", F.explode(all_groups))
    as_asking = rows.where(asks).withColumn("b", F.explode(everywhere)).withColumn("g", F.explode(own_group))
    return as_member.unionByName(as_asking).withColumn("cell", F.col("b") * (1 << 20) + F.col("g"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The first document of each component, and all that are linked with nothing; all columns kept.

    Null and repeated ids lose no text: rows are told apart by id and text.
    Only rows that repeat both stay or go together.
    """
    found = ngram_components(docs, width, percent, id_col, text_col).where(~F.col("first"))
    same = F.col(f"d.{id_col}").eqNullSafe(F.col("copy.id")) & (F.xxhash64(f"d.{text_col}") == F.col("copy.version"))
    return docs.alias("d").join(found.select(F.col(id_col).alias("id"), "version").alias("copy"), same, "left_anti")
