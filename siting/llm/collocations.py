"""Phrase collocations: which words of a language stand together more often than apart."""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siting.llm import quotient_filter as qf
from siting.llm.staging import stage

LONGEST = 4
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_CLASSES = bytes.maketrans(_BREAKS + b"\t", b"\xff" * len(_BREAKS) + b" ")  # 0xff stands in no UTF-8 text
_CHUNK = 2 << 20  # bytes of text whose words are counted at once
_HELD = 1_000_000  # entries of a filter that a task sends on
_WORDS_PER_BUCKET = 4_000_000
_BITMAP_BITS = 26


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The words of the texts in turn, in lower case, with b"\\xff" between pieces."""
    data = b"\xff".join((t or "").encode("utf-8", "surrogatepass") for t in texts).lower().translate(_CLASSES)
    start = 0
    while start < len(data):
        end = data.find(b"\xff", start + _CHUNK)  # no phrase crosses a break, so texts may be cut there
        end = len(data) if end < 0 else end
        yield data[start:end].replace(b"\xff", b" \xff ").split()
        start = end


def encode_words(docs: DataFrame, seed: int) -> DataFrame:
    """Rows (lang, words, codes, counts, places), each for some texts of one language.

    words are the different words, codes their 64-bit codes and counts how often
    they stand there; places says for every word in the text which of them it is,
    or 0 for a break between pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_lang: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                of_lang.setdefault(lang, []).append(text)
            for lang, texts in of_lang.items():
                for found in _chunks(texts):
                    counts = Counter(found)
                    counts.pop(b"\xff", None)
                    place = {w: k for k, w in enumerate(counts, 1)} | {b"\xff": 0}
                    places = np.fromiter(map(place.__getitem__, found), np.uint32, len(found))
                    codes = [xxhash.xxh3_64_intdigest(w, seed) - 2**63 for w in counts]  # as signed longs
                    row = {
                        "lang": pa.array([lang]), "words": pa.array([list(counts)], pa.list_(pa.binary())),
                        "codes": pa.array([codes], pa.list_(pa.int64())),
                        "counts": pa.array([list(counts.values())], pa.list_(pa.int64())),
                        "places": pa.array([places.astype(_places_type(len(codes))).tobytes()], pa.binary()),
                    }
                    yield pa.RecordBatch.from_pydict(row)

    schema = "lang string, words array<binary>, codes array<long>, counts array<long>, places binary"
    return docs.mapInArrow(run, schema)


def _places_type(n_words: int) -> type:
    return np.uint16 if n_words < 2**16 else np.uint32


def _bitmap(keys: DataFrame) -> np.ndarray:
    """Which highest bits the longs of column key have: 8 MB, however many keys there are."""
    bit = F.shiftrightunsigned("key", 64 - _BITMAP_BITS)
    # Spark's bitmaps count positions from 1 in buckets of 32,768.
    parts = keys.select((bit + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
    out = np.zeros(1 << _BITMAP_BITS - 3, np.uint8)
    for bucket, bits in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit"))).collect():
        out[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bits, np.uint8)
    return out


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - _BITMAP_BITS)
    return bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1


def count_phrases(encoded: DataFrame, size: int, shorter: np.ndarray, buckets: int, least: int) -> DataFrame:
    """(lang, key, codes, n) for the phrases of `size` words that occur `least` times or more.

    `shorter` marks the frequent phrases of one word less. Only phrases that
    begin and end with such a one are counted; a few others that share its bits
    are too, and fall out at the end. Every task counts its texts in quotient
    filters, cut by range of quotient into `buckets`, and a bucket's filters are
    merged in one place.
    """

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[qf.Filter]] = {}

        def blocks() -> Iterator[pa.RecordBatch]:
            for lang, filters in held.items():
                mixed, others, counts = qf.merge(filters)
                if not len(mixed):
                    continue
                bucket = ((mixed >> np.uint64(64 - qf.QUOTIENT_BITS)) * np.uint64(buckets) >> np.uint64(qf.QUOTIENT_BITS)).astype(int)
                used, at = np.unique(bucket, return_index=True)
                cuts = list(zip(at, [*at[1:], len(mixed)], strict=True))
                data = [qf.to_bytes((mixed[a:b], others[:, a:b], counts[a:b])) for a, b in cuts]
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(used)), "bucket": pa.array(used, pa.int32()), "entries": pa.array(data, pa.binary())}
                )
            held.clear()

        for batch in batches:
            for lang, codes, places in zip(*(batch.column(k) for k in range(3)), strict=True):
                known = np.concatenate((np.zeros(1, np.uint64), codes.values.to_numpy().view(np.uint64)))
                places = np.frombuffer(places.as_buffer(), _places_type(len(known) - 1)).astype(np.int64)
                text = known[places]
                if len(text) < size:
                    continue
                whole = places > 0
                windows = lambda n: np.stack([text[k : len(text) - n + 1 + k] for k in range(n)])
                inner = windows(size - 1)
                frequent = _has(shorter, qf.permute(inner) if size > 2 else inner[0])
                unbroken = np.logical_and.reduce([whole[k : len(text) - size + 1 + k] for k in range(size)])
                at = np.flatnonzero(frequent[:-1] & frequent[1:] & unbroken)
                found = np.stack([text[at + k] for k in range(size)])
                own = held.setdefault(lang.as_py(), [])
                own.append(qf.combine(qf.permute(found), found[1:], np.ones(len(at), np.int64)))
                if sum(len(f[0]) for f in own) > _HELD:
                    own[:] = [qf.merge(own)]
                if sum(len(f[0]) for filters in held.values() for f in filters) > _HELD:
                    yield from blocks()
        yield from blocks()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b.column(k).to_pylist() for k in range(3)), strict=True))
        for (lang, _), own in groupby(rows, key=lambda r: r[:2]):
            mixed, others, counts = qf.merge([qf.from_bytes(r[2]) for r in own])
            kept = counts >= least
            mixed, others, counts = mixed[kept], others[:, kept], counts[kept]
            codes = np.concatenate((qf.first_codes(mixed, others)[None], others)).T.reshape(-1).view(np.int64)
            columns = {
                "lang": pa.array([lang] * len(mixed), pa.string()), "key": pa.array(mixed.view(np.int64)),
                "codes": pa.ListArray.from_arrays(np.arange(0, len(codes) + 1, size, np.int32), pa.array(codes)),
                "n": pa.array(counts),
            }
            yield pa.RecordBatch.from_pydict(columns)

    filters = encoded.select("lang", "codes", "places").mapInArrow(shard, "lang string, bucket int, entries binary")
    dealt = filters.repartition("lang", "bucket").sortWithinPartitions("lang", "bucket")
    return stage(dealt.mapInArrow(join, "lang string, key long, codes array<long>, n long"), f"phrases-{size}")


def _scored(phrases: DataFrame) -> DataFrame:
    """Candidates (lang, codes, a, l, r, score) by their lowest-scoring cut."""
    counted = phrases.select("lang", "codes", "n")
    size = F.size("codes")
    cut = F.explode(F.sequence(F.lit(1), size - 1)).alias("k")
    cuts = counted.where(size > 1).select("lang", "codes", F.col("n").alias("a"), cut)
    cuts = cuts.select("*", F.slice("codes", F.lit(1), F.col("k")).alias("left"), F.slice("codes", F.col("k") + 1, size - F.col("k")).alias("right"))
    part = lambda codes, n: counted.select("lang", F.col("codes").alias(codes), F.col("n").alias(n))
    both = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    both = both.withColumn("product", wide("a") * F.lit(2_000_000)).withColumn("total", wide("l") + wide("r"))
    both = both.withColumn("score", F.expr("product div total"))
    lowest = both.groupBy("lang", "codes", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "codes", "a", "cut.l", "cut.r", "cut.score")


def _longest_uses(phrases: DataFrame) -> DataFrame:
    """(lang, codes, within): for every phrase inside a longer one, the highest count of such a longer one."""
    size = F.size("codes")
    starts = lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("codes", at, n))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), starts))
    parts = phrases.where(size > 2).select("lang", "n", F.explode(inner).alias("codes"))
    return parts.groupBy("lang", "codes").agg(F.max("n").alias("within"))


def mine_collocations(
    docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """Each language's first `top` phrases: lang, rank, phrase, a, l, r, n, score.

    Texts are taken with A-Z in lower case, cut into pieces at `. , ; : ! ?` and
    line ends, and those into words at spaces and tabs. Phrases are two to four
    words of a piece that occur `least` times or more (a) in their language. n
    counts all its words. Cutting a phrase in two gives the counts l and r of
    its parts and the score floor(2000000 a / (l + r)), a million for parts that
    never stand apart; the lowest-scoring cut counts, then the first. A phrase
    goes if a longer one around it has `covered` percent of its count or more.
    Phrases are ordered by score, count and text.

    A null language is `und`; null and empty texts have no words; repeated rows
    each count. Words are told apart by 64-bit codes; another seed is taken if
    two words of the corpus share one.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    for seed in count(1):
        encoded = stage(encode_words(rows, seed), "words").withColumn("chunk", F.xxhash64("codes"))
        met = encoded.select("lang", "chunk", F.explode(F.arrays_zip("codes", "counts", "words")).alias("w")).select(
            "lang", "chunk", F.col("w.codes").alias("code"), F.col("w.counts").alias("n"), F.col("w.words").alias("word")
        )
        words = met.withColumn("check", F.xxhash64("word")).groupBy("lang", "code").agg(
            F.sum("n").alias("n"), F.min("check").alias("low"), F.max("check").alias("high"), F.min("chunk").alias("chunk")
        )
        totals = words.groupBy("lang").agg(F.sum("n").alias("total"), F.max((F.col("low") != F.col("high")).cast("int")).alias("mixed_up"))
        words, totals = stage(words.where(F.col("n") >= least).select("lang", "code", "n", "chunk"), "frequent"), stage(totals, "totals")
        n_words, mixed_up = totals.agg(F.sum("total"), F.max("mixed_up")).first()
        if not mixed_up:
            break

    buckets = min(1 << qf.QUOTIENT_BITS, 1 + (n_words or 0) // _WORDS_PER_BUCKET)
    levels = [words.select("lang", F.col("code").alias("key"), F.array("code").alias("codes"), "n")]
    for size in range(2, LONGEST + 1):
        levels.append(count_phrases(encoded, size, _bitmap(levels[-1].select("key")), buckets, least))
    phrases = stage(functools.reduce(DataFrame.unionByName, levels).drop("key"), "phrases")

    wide = lambda c: F.col(c).cast("decimal(20,0)")
    scored = _scored(phrases).join(_longest_uses(phrases), ["lang", "codes"], "left")
    kept = scored.where(F.col("within").isNull() | (100 * wide("within") < covered * wide("a"))).drop("within")
    kept = stage(kept, "scored")

    places = kept.select("lang", "codes", F.posexplode("codes").alias("at", "code"))
    # Each word is spelled from one chunk that holds it.
    needed = words.join(places.select("lang", "code").distinct(), ["lang", "code"]).select("chunk", "code").distinct()
    spelled = met.select("chunk", "code", "word").join(needed, ["chunk", "code"]).select("code", "word").distinct()
    text = F.array_sort(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word"))))
    named = places.join(spelled, "code").groupBy("lang", "codes").agg(F.concat_ws(" ", F.transform(text, lambda w: w["word"])).alias("phrase"))
    named = kept.join(named, ["lang", "codes"])

    # The best of 64 shares of each language first, so that no language is sorted whole in one task.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = named.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
    ranked = first.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )
