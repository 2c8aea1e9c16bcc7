"""Near-duplicate lines by an exact set-similarity join, in DataFrame operations only."""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siting.llm.staging import stage

_BUCKETS = 1 << 16
_HASH = (1 << 56) - 1
_BROADCAST_ROWS = 2_000_000  # of two numbers each


def _one_space(text: Column) -> Column:
    """The text with one space for each run of white space other than newlines, as most texts have it already."""
    odd = functools.reduce(operator.or_, (F.contains(text, F.lit(space)) for space in ("  ", "\t", "\x0b", "\f", "\r")))
    return F.when(odd, F.regexp_replace(text, r"[ \t\x0b\f\r]+", " ")).otherwise(text)


def _words(line: Column) -> Column:
    """All words of a line with single spaces; a line without any gives one empty word."""
    return F.split(F.trim(line), " ")


def word_rarity(docs: DataFrame) -> bytes:
    """A rarity class from 0 (rarest) to 127 for each of 65,536 buckets of words.

    Counts every word of column text; id is needed too. The buckets merge rare words, which only
    makes the order of tokens coarser, never the result wrong.
    """
    words = _lines(docs).select(F.explode(_words(F.col("content"))).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(F.lit(_BUCKETS - 1)).cast("int").alias("b")).count().collect()
    classes = bytearray(_BUCKETS)
    for b, n in counts:
        classes[b] = min(127, int(3 * math.log2(n + 1)))
    return bytes(classes)


def _tokens(line: Column, rarity: bytes) -> Column:
    """The distinct words of a line as numbers that sort by rarity, then by hash."""
    ranks = F.split(F.lit(",".join(str(r << 56) for r in rarity)), ",").cast("array<long>")

    def number(h: Column) -> Column:  # never null, so that the numbers are sorted as plain longs
        rank = F.coalesce(F.get(ranks, h.bitwiseAND(F.lit(_BUCKETS - 1)).cast("int")), F.lit(0).cast("long"))
        return h.bitwiseAND(F.lit(_HASH)).bitwiseOR(rank)

    return F.array_distinct(F.sort_array(F.transform(F.transform(_words(line), lambda w: F.xxhash64(w)), number)))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: at (id, hash of the text, line number) and content; only those in numbers if there is such a column."""
    numbers = ["numbers"] if "numbers" in docs.columns else []
    lines = F.posexplode(F.split(_one_space(F.col("text")), "\n")).alias("line", "content")
    lines = docs.select("id", F.xxhash64("text").alias("version"), *numbers, lines)
    lines = lines.where(F.array_contains("numbers", F.col("line"))) if numbers else lines
    return lines.where(~F.col("content").isin("", " ")).select(F.struct("id", "version", "line").alias("at"), "content")


def _prefix(percent: int) -> Column:
    """The rarest tokens in 31 bits, of which two sets at `percent` similarity share at least one."""
    n = F.size("tokens")
    return _short(F.slice("tokens", 1, (n - F.ceil(n * percent / 100 - 1e-9) + 1).cast("int")))


def _short(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: t.bitwiseAND(F.lit(2**31 - 1)).cast("int"))


def _parity(tokens: Column, half: bool) -> Column:
    """64 bits, each the parity of the tokens that fall to it: of all, or of the half with a certain bit."""

    def flip(bits: Column, token: Column) -> Column:
        one = F.shiftright(token, 6).bitwiseAND(F.lit(1)) if half else F.lit(1).cast("long")
        return bits.bitwiseXOR(F.call_function("shiftleft", one, token.bitwiseAND(F.lit(63)).cast("int")))

    return F.aggregate(tokens, F.lit(0).cast("long"), flip)


def _may_match(percent: int) -> Column:
    """Length, difference and position filters for entries a and b of one token; no similar pair fails at its first common token."""
    both, rest = F.col("a.n") + F.col("b.n"), F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    different = F.bit_count(F.col("a.odd").bitwiseXOR(F.col("b.odd"))) + F.bit_count(F.col("a.even").bitwiseXOR(F.col("b.even")))
    return (
        (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
        & (rest * (100 + percent) >= percent * both)
        & (different * (100 + percent) <= (100 - percent) * both)
    )


def _has_match(entries: DataFrame, condition: Column) -> DataFrame:
    """Entries a for which some entry b of the same token meets the condition."""
    return entries.alias("a").join(
        entries.alias("b"), (F.col("a.token") == F.col("b.token")) & (F.col("a.mark") != F.col("b.mark")) & condition, "left_semi"
    )


def _similar(percent: int) -> Column:
    common = F.size(F.array_intersect("a.tokens", "b.tokens"))
    return common * (100 + percent) >= percent * (F.col("a.n") + F.col("b.n"))


def repeated_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, version, n_lines, repeated) for every document with a word.

    n_lines counts the lines with words; repeated lists the numbers of the
    lines to remove. Lines are what stands between newlines, numbered from 0,
    and are compared as sets of words. A line goes when an earlier one (smaller
    id, then number) has a Jaccard similarity of at least `percent` in 100 with
    it, whether or not that one stays itself. Lines without words always stay.
    version is a hash of the text, which tells rows with a repeated id apart;
    rows that repeat id and text have one result. A null id counts as the
    smallest.

    Equal sets are counted as one. Their tokens are ordered by rarity, and only
    sets that share one of their rarest tokens and pass the length, position
    and difference filters are compared exactly. Both joins ask whether a
    partner exists and stop at the first, so a group of similar lines is never
    written out as pairs. Words of two compared lines are told apart by 31 bits
    of their hash, so they are confused less than once in a million comparisons.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rarity = word_rarity(rows)
    tokens = _lines(rows).select("at", _tokens(F.col("content"), rarity).alias("tokens"))
    parity = tokens.select("*", _parity(F.col("tokens"), half=False).alias("all"), _parity(F.col("tokens"), half=True).alias("even"))
    lines = stage(
        parity.select(
            F.xxhash64("tokens").alias("mark"), "at", F.size("tokens").alias("n"), "even",
            F.col("all").bitwiseXOR(F.col("even")).alias("odd"), _prefix(percent).alias("prefix"),
        ),
        "lines",
    )
    one = F.min(F.struct("at", "n", "even", "odd", "prefix")).alias("one")
    sets = stage(lines.groupBy("mark").agg(one).select("mark", "one.*").withColumnRenamed("at", "first"), "sets")
    entries = sets.select("mark", "n", "even", "odd", F.posexplode("prefix").alias("place", "token"))
    likely = stage(_has_match(entries, _may_match(percent)).select("mark", "token", "place", "n", "even", "odd"), "likely")

    firsts = sets.select("mark", "first")
    wanted = stage(firsts.join(likely.select("mark").distinct(), "mark", "left_semi"), "wanted")
    numbers = wanted.groupBy(F.col("first.id").alias("of")).agg(F.collect_list("first.line").alias("numbers"))
    if wanted.count() <= _BROADCAST_ROWS:
        numbers = F.broadcast(numbers)
    few = _lines(rows.join(numbers, F.col("id").eqNullSafe(F.col("of")))).select(F.col("at").alias("first"), _short(_tokens(F.col("content"), rarity)).alias("tokens"))
    full = likely.join(stage(wanted.join(few, "first"), "compared"), "mark")
    matched = _has_match(full, (F.col("b.first") < F.col("a.first")) & _may_match(percent) & _similar(percent)).select("mark").distinct()

    verdicts = stage(firsts.join(matched.withColumn("matched", F.lit(True)), "mark", "left"), "verdicts")
    repeats = F.col("matched").isNotNull() | (F.col("at") > F.col("first"))
    return (
        lines.select("mark", "at").join(verdicts, "mark")
        .groupBy("at.id", "at.version")
        .agg(
            F.size(F.collect_set("at.line")).cast("long").alias("n_lines"),
            F.array_sort(F.collect_set(F.when(repeats, F.col("at.line")))).alias("repeated"),
        )
        .withColumnRenamed("id", id_col)
    )


def drop_repeated_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their repeated lines; all columns kept.

    Documents that lose every line with a word are dropped, since earlier ones
    hold all they said. Null texts and texts without words stay as they are.
    """
    found = repeated_lines(docs, percent, id_col, text_col).where(F.size("repeated") > 0)
    found = found.withColumnRenamed(id_col, "id").alias("found")
    text = F.col(f"d.{text_col}")
    same = F.col(f"d.{id_col}").eqNullSafe(F.col("found.id")) & (F.xxhash64(text) == F.col("found.version"))
    left = F.filter(F.split(text, "\n"), lambda _, k: ~F.array_contains("found.repeated", k))
    text = F.when(F.col("found.repeated").isNull(), text).otherwise(F.array_join(left, "\n")).alias(text_col)
    loses_all = F.coalesce(F.size("found.repeated") == F.col("found.n_lines"), F.lit(False))
    joined = docs.alias("d").join(found, same, "left").where(~loses_all)
    return joined.select(*[text if c == text_col else F.col(f"d.{c}") for c in docs.columns])
