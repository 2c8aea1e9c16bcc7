"""Repeated passages across documents: paragraphs matched by MinHash bands, verified and clustered."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siting.llm.components import connected_components
from siting.llm.ngram_join import left_out, link_roots, signature, verified_links
from siting.llm.shingles import mix, shingle_runs, shingle_sets
from siting.llm.staging import stage

BANDS = 5  # of two rows each: a pair at similarity 0.8 shares a band with a chance of 99.4%, one at 0.1 with 5%
SHORTEST_WORDS = 8
_LONG = 32  # words, from which on a paragraph also counts in parts
_LONGEST = 1 << 20  # characters
_NEARLY_LONG = 26  # words, from which on a paragraph can be 80% like a long one
_SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+\Z")
_WORD = re.compile(r"\S+\s*")
_PLACE_BITS = 24  # of a place: length of the paragraph; its start stands above
_ENTRY = np.dtype([("key", "<u8"), ("mark", "<u4"), ("id", "<i8"), ("place", "<i8")])
_LINK = np.dtype([("id", "<i8"), ("place", "<i8"), ("to_id", "<i8"), ("to_place", "<i8"), ("step", "<i4")])
_LOCAL, _GLOBAL, _CANDIDATE = range(3)  # steps: to the first of the batch, to the first of all, to be compared
_BLOCK_CHARS = 1 << 20
_BLOCK = 1024  # paragraphs of a band that are compared at once
_DOCS_PER_BUCKET = 2500


def paragraph_places(text: str) -> list[tuple[int, int]]:
    """(start, end) of the paragraphs of a text.

    A paragraph ends with a sentence or line; one of fewer than eight words
    goes on to the next end. Boundaries thus fall into step soon after the
    start of any passage, wherever it stands. Paragraphs of 32 words or more
    also count in parts, so that a passage is found that begins inside one.
    Strings without an end are cut every million characters.
    """
    places, start, words = [], 0, 0
    for m in _SENTENCE.finditer(text):
        words += len(m[0].split())
        while m.end() - start > _LONGEST:
            places.append((start, start + _LONGEST))
            start, words = start + _LONGEST, SHORTEST_WORDS
        if words >= SHORTEST_WORDS:
            places.append((start, m.end()))
            if words >= _LONG:
                places += _parts(text, start, m.end())
            start, words = m.end(), 0
    if words:
        places.append((start, len(text)))
    return places


def _parts(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Parts of eight words or more of a long paragraph, which end at words chosen by their hash."""
    words = 0
    for w in _WORD.finditer(text, start, end):
        words += 1
        if words >= SHORTEST_WORDS and zlib.crc32(w[0].strip().encode("utf-8", "surrogatepass")) % 8 == 0:
            yield start, w.end()
            start, words = w.end(), 0
    if words >= SHORTEST_WORDS:
        yield start, end


def _entries(ids: list[int], texts: list[str], width: int) -> Iterator[np.ndarray]:
    """For each paragraph, its band keys; the first, or that of a paragraph too short for bands, is even."""
    units, owners, places, held = [], [], [], 0
    for k, text in enumerate(texts):
        for start, end in paragraph_places(text):
            words = text[start:end].encode("utf-8", "surrogatepass").lower().split()
            if words:
                units.append(words)
                owners.append(ids[k])
                places.append(start << _PLACE_BITS | end - start)
        held += len(text)
        if units and (held >= _BLOCK_CHARS or k == len(texts) - 1):
            yield _keyed(units, np.array(owners, np.int64), np.array(places, np.int64), width)
            units, owners, places, held = [], [], [], 0
    if units:
        yield _keyed(units, np.array(owners, np.int64), np.array(places, np.int64), width)


def _keyed(units: list[list[bytes]], owners: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    hashes, starts = shingle_runs(units, width)
    counts = np.diff(np.append(starts, len(hashes)))
    rank = np.arange(len(hashes), dtype=np.uint64) - np.repeat(starts, counts).astype(np.uint64)
    whole = mix(np.add.reduceat(mix(hashes + rank * np.uint64(0x632BE59BD9B4E019)), starts))
    least = [
        np.minimum.reduceat(mix(hashes ^ np.uint64(0x9E3779B97F4A7C15 * (row + 1) % 2**64)), starts) for row in range(2 * BANDS)
    ]
    long = counts >= 4  # shorter ones reach 0.8 only when they are equal
    keys, which = [], []
    for band in range(BANDS):
        key = mix(mix(least[2 * band] + np.uint64(band)) + least[2 * band + 1])
        # Equal paragraphs share every band, so one of them is enough to find them.
        key = np.where(long, key, whole) & ~np.uint64(1) if band == 0 else key | np.uint64(1)
        which.append(np.arange(len(units)) if band == 0 else np.flatnonzero(long))
        keys.append(key[which[-1]])
    which = np.concatenate(which)
    # Long paragraphs have bands of their own, or each would meet its own parts; nearly long ones have both.
    words, keys = counts[which] + width - 1, np.concatenate(keys)
    apart = np.where(words >= _LONG, mix(keys) & ~np.uint64(1) | keys & np.uint64(1), keys)
    both = np.flatnonzero((words >= _NEARLY_LONG) & (words < _LONG))
    keys = np.concatenate((apart, mix(keys[both]) & ~np.uint64(1) | keys[both] & np.uint64(1)))
    which = np.concatenate((which, which[both]))
    out = np.empty(len(which), _ENTRY)
    out["key"], out["id"], out["place"] = keys, owners[which], places[which]
    out["mark"] = (whole >> np.uint64(1))[which]
    return out


def _first_and_links(entries: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The first entry of every different paragraph of a key, and links to it from the equal ones."""
    entries = entries[np.lexsort((entries["place"], entries["id"], entries["mark"], entries["key"]))]
    new = np.ones(len(entries), bool)
    new[1:] = (entries["key"][1:] != entries["key"][:-1]) | (entries["mark"][1:] != entries["mark"][:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(entries)), 0))
    later = np.flatnonzero(~new & (entries["key"] % 2 == 0))
    return entries[new], _links(entries[later], entries[first[later]], step)


def _links(a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    out = np.empty(len(a), _LINK)
    out["id"], out["place"], out["to_id"], out["to_place"], out["step"] = a["id"], a["place"], b["id"], b["place"], step
    return out


def _candidates(first: np.ndarray) -> np.ndarray:
    """All paragraphs that share a band with a different one, each with the band's key."""
    same = first["key"][1:] == first["key"][:-1]
    shared = first[np.append(same, False) | np.insert(same, 0, False)] if len(first) else first
    out = _links(shared, shared, _CANDIDATE)
    out["to_id"], out["to_place"] = shared["key"].view(np.int64), 0
    return out


def candidate_links(docs: DataFrame, width: int) -> DataFrame:
    """Links (a, b, step) from paragraphs to the first equal one, and candidates; a and b are (id, place).

    A candidate shares a band with a different paragraph; its b.id is the key of the band.

    Every task first joins its own equal paragraphs, so a frequent one leaves
    it once for each batch: later ones link to the first of the batch, and that
    one to the first of all. Different paragraphs of a band all travel on.
    Entries travel in blocks by range of key.
    """
    buckets = 1 + docs.count() // _DOCS_PER_BUCKET

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(_entries(batch.column(0).to_pylist(), batch.column(1).to_pylist(), width))
            if not parts:
                continue
            first, links = _first_and_links(np.concatenate(parts), _LOCAL)
            bucket = ((first["key"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            used, at = np.unique(bucket, return_index=True)
            blocks = [first[a:b].tobytes() for a, b in zip(at, [*at[1:], len(first)], strict=True)]
            none = [b""] * len(blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*used, int(used[0])], pa.int64()), pa.array([*blocks, b""], pa.binary()), pa.array([*none, links.tobytes()], pa.binary())],
                ["bucket", "entries", "links"],
            )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for _, own in groupby(rows, key=lambda r: r[0]):
            own = list(own)
            found = [np.frombuffer(r[2], _LINK) for r in own]
            first, links = _first_and_links(np.frombuffer(b"".join(r[1] for r in own), _ENTRY), _GLOBAL)
            links = np.concatenate([*found, links, _candidates(first)])
            for at in range(0, len(links), 50_000):
                part = links[at : at + 50_000]
                yield pa.RecordBatch.from_arrays([pa.array(part[n]) for n in _LINK.names], list(_LINK.names))

    rows = docs.mapInArrow(spread, "bucket long, entries binary, links binary")
    dealt = rows.repartition("bucket").sortWithinPartitions("bucket")
    links = dealt.mapInArrow(match, "id long, place long, to_id long, to_place long, step int")
    ends = F.struct("id", "place"), F.struct(F.col("to_id").alias("id"), F.col("to_place").alias("place"))
    return links.select(ends[0].alias("a"), ends[1].alias("b"), "step")


def _compared(routed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) of signatures that join each linked group within each (family, cell); most bands hold two or three paragraphs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                columns = [c.to_pylist() for c in batch.columns]
                yield from zip(columns[0], columns[1], columns[2], shingle_sets(columns[3], width), strict=True)

        found: list[tuple[int, int]] = []
        for _, members in groupby(rows(), key=lambda r: r[:2]):
            _, _, marks, sets = zip(*members, strict=True)
            if len(sets) == 2:
                sizes, every = len(sets[0]) + len(sets[1]), np.sort(np.concatenate(sets))
                common = np.count_nonzero(every[1:] == every[:-1])
                found += [(marks[1], marks[0])] if 100 * common >= percent * (sizes - common) else []
            elif len(sets) > 2:
                found += [(marks[k], marks[r]) for k, r in enumerate(link_roots(list(sets), percent).tolist()) if k != r]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    dealt = routed.repartition("family", "cell").sortWithinPartitions("family", "cell")
    return dealt.select("family", "cell", "mark", "text").mapInArrow(run, "a bigint, b bigint")


def _near(docs: DataFrame, candidates: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links (a, b) from candidates to the first paragraph that they reach by similar ones.

    The different paragraphs of a band meet in one task, in blocks of about a
    thousand, where every similarity is computed exactly.
    """
    wanted = stage(candidates.groupBy("a.id").agg(F.collect_set("a.place").alias("places")), "wanted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text, places in zip(*(batch.column(k) for k in range(3)), strict=True):
                text, places = text.as_py(), places.as_py()
                parts = [text[p >> _PLACE_BITS : (p >> _PLACE_BITS) + (p & (1 << _PLACE_BITS) - 1)] for p in places]
                marks = [signature(tokens) for tokens in shingle_sets(parts, width)]
                numbers = [pa.array(c, pa.int64()) for c in ([i.as_py()] * len(places), places, marks)]
                yield pa.RecordBatch.from_arrays([*numbers, pa.array(parts, pa.string())], ["id", "place", "mark", "text"])

    texts = docs.join(wanted, "id").select("id", "text", "places")
    texts = stage(texts.mapInArrow(cut, "id long, place long, mark long, text string"), "paragraphs")
    node = F.struct("id", "place")
    sets = stage(texts.groupBy("mark").agg(F.min(node).alias("first")), "sets")  # equal sets are compared as one

    bands = candidates.select("a.id", "a.place", F.col("b.id").alias("family")).join(texts.drop("text"), ["id", "place"])
    bands = bands.select("family", "mark").distinct()
    sizes = bands.groupBy("family").agg(F.count("*").alias("n"), F.ceil(F.count("*") / _BLOCK).alias("blocks")).where("n > 1")
    one = texts.join(sets.select("mark", "first.*"), ["mark", "id", "place"]).select("mark", "text").dropDuplicates(["mark"])
    members = stage(bands.join(sizes.drop("n"), "family").join(one, "mark"), "members")
    block = F.pmod(F.xxhash64("mark"), F.col("blocks"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("mark", F.lit(1)), F.col("blocks") * (_BLOCK // 8)) == 0)
    routed = members.withColumn("cell", F.explode(F.when(pivot, everywhere).otherwise(F.array(block))))
    percent = round(100 * similarity)
    links = stage(_compared(routed, width, percent), "links")
    crowded = members.where("blocks > 1")
    if not crowded.isEmpty():
        links = stage(links.union(verified_links(left_out(crowded, links, block, everywhere), width, percent)), "links")

    linked = connected_components(links, "linked")
    roots = sets.join(linked, F.col("mark") == F.col("node"), "left").select("mark", "first", F.coalesce("root", "mark").alias("root"))
    least = roots.groupBy("root").agg(F.min("first").alias("b"))
    of_set = stage(roots.join(least, "root").select("mark", "b"), "roots")
    return texts.join(of_set, "mark").select(node.alias("a"), "b").where("a <> b")


def _onward(links: DataFrame, further: DataFrame) -> DataFrame:
    """`links` with ends moved on by `further`, and those of `further`."""
    moved = links.join(further.select(F.col("a").alias("b"), F.col("b").alias("c")), "b", "left")
    return moved.select("a", F.coalesce("c", "b").alias("b")).union(further)


def repeated_passages(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, min_chars: int = 150, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Passages to remove because an earlier one says the same: id, start, end, keep_id, paragraphs.

    Paragraphs that are equal, or share a MinHash band and have a Jaccard
    similarity of at least `similarity` between their sets of `width`-word
    shingles, are linked. All different paragraphs of a band are compared. Of every component of links the first paragraph (smallest
    id, then place) stays. Neighbouring paragraphs to remove form one passage,
    reported from `min_chars` characters on; keep_id holds what stays of its
    first paragraph. Offsets count code points, ends are exclusive. Null and
    empty texts and null ids have no passages.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text <> ''")
    links = stage(candidate_links(rows, width), "links")
    near = _near(rows, links.where(F.col("step") == _CANDIDATE), width, similarity)
    step = lambda k: links.where((F.col("step") == k) & (F.col("a") != F.col("b"))).select("a", "b")
    found = _onward(step(_LOCAL), _onward(step(_GLOBAL), near)).distinct()
    start = F.shiftright("a.place", _PLACE_BITS)
    removed = found.select(
        F.col("a.id").alias("id"), start.alias("start"), F.col("b.id").alias("keep_id"),
        (start + F.col("a.place").bitwiseAND((1 << _PLACE_BITS) - 1)).alias("end"),
    )
    in_text = Window.partitionBy("id").orderBy("start")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))  # long paragraphs overlap their parts
    breaks: Column = F.coalesce((reached < F.col("start")).cast("int"), F.lit(1))
    runs = removed.withColumn("run", breaks).withColumn("run", F.sum("run").over(in_text))
    passages = runs.groupBy("id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("keep_id", "start").alias("keep_id"), F.count("*").alias("paragraphs")
    )
    return passages.where(F.col("end") - F.col("start") >= min_chars).drop("run").withColumnRenamed("id", id_col)
