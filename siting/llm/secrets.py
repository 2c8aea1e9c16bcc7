"""Secret scan: credential patterns, and random strings that a tokenizer compresses badly."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siting.llm.bpe import BpeFile

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

_UUID = r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
UUID = re.compile(rf"(?<![0-9A-Za-z]){_UUID}(?![0-9A-Za-z])")

#: Whole strings that look random but are known to be harmless.
KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"  # digests, lower case
    r"|[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{56}|[0-9A-F]{64}|[0-9A-F]{96}|[0-9A-F]{128}"
    rf"|{_UUID}"
    r"|sha(?:1|256|384|512)-[A-Za-z0-9+/]+={0,2}"  # subresource digest
    r"|[0-9+/_=-]+"  # numbers, dates, rules
    r")"
)
KINDS = ("assign", "access", "hex", "random")


SHORTEST = 20
_SEPARATORS = "/=_-"
_PART = re.compile(r"[^/=_-]+")
_ENCODED_AT_ONCE = 4096  # characters; a longer string gains at most one token for each cut


def token_gains(s: str, lengths: list[int], max_ratio: float) -> list[float]:
    """How far each token of `s` falls short of `max_ratio` characters; below 0 for longer tokens.

    Separators, and words or numbers that are a whole part between separators
    and one token, are no sign of randomness however short they are.
    """
    gains, at = [], 0
    for n in lengths:
        end = at + n
        gain = max_ratio - n
        if gain > 0 and (at == 0 or s[at - 1] in _SEPARATORS) and (end == len(s) or s[end] in _SEPARATORS):
            gain = 0.0
        elif gain > 0 and not s[at:end].strip(_SEPARATORS):
            gain = 0.0
        gains.append(gain)
        at = end
    return gains


def random_parts(lengths: list[int], gains: list[float]) -> Iterator[tuple[int, int]]:
    """(start, end) of stretches of tokens whose gains sum to more than 0, 20 characters or more each.

    The running sum grows with short tokens and falls with long ones, so a
    random stretch runs from a low to a peak.
    """
    places, sums = [0], [0.0]
    for n, gain in zip(lengths, gains, strict=True):
        places.append(places[-1] + n)
        sums.append(sums[-1] + gain)
    low = trail = at = 0
    while at < len(places):
        while places[at] - places[trail] >= SHORTEST:
            low = trail if sums[trail] < sums[low] else low
            trail += 1
        if trail > low and sums[at] > sums[low]:
            peak = at
            while at < len(places) and sums[at] > sums[low]:
                peak = at if sums[at] > sums[peak] else peak
                at += 1
            first = min((k for k in range(low, peak) if places[peak] - places[k] >= SHORTEST), key=sums.__getitem__)
            yield places[first], places[peak]
            low = trail = at = peak
        at += 1


def random_spans(s: str, lengths: list[int], max_ratio: float) -> list[tuple[int, int]]:
    """The random stretches of `s`, each with the rest of the parts, between separators, that it begins and ends in."""
    stretches = list(random_parts(lengths, token_gains(s, lengths, max_ratio)))
    if not stretches:
        return []
    parts = [m.span() for m in _PART.finditer(s)]
    starts, ends = [a for a, _ in parts], [b for _, b in parts]
    padding = len(s.rstrip("="))
    known = [m.span() for m in UUID.finditer(s)]
    found = {}  # stretches within one part have the same bounds
    for start, end in stretches:
        first, last = bisect_right(ends, start), bisect_left(starts, end) - 1
        if first > last:
            continue
        start, end = starts[first], len(s) if ends[last] == padding else ends[last]
        around = bisect_right(known, (start, len(s))) - 1
        if around < 0 or end > known[around][1]:
            found[start, end] = None
    return [span for span in found if not KNOWN.fullmatch(s, *span)]


def find_spans(text: str, token_lengths, max_ratio: float) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of every finding, ordered by start, then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    starts, reach = [x for x, _, _ in found], list(accumulate((y for _, _, y in found), max))
    for m in CANDIDATE.finditer(text):
        s = m[0]
        if KNOWN.fullmatch(s):
            continue
        for start, end in random_spans(s, token_lengths(s), max_ratio):
            a, b = m.start() + start, m.start() + end
            before = bisect_left(starts, b)  # of the other findings, those that start before this one ends
            if not before or reach[before - 1] <= a:
                found.append((a, 3, b))
    return sorted(set(found))


def scan_secrets(
    docs: DataFrame, bpe: BpeFile, id_col: str = "doc_id", text_col: str = "text", max_ratio: float = 2.0
) -> DataFrame:
    """Every secret-like span of every whole text, one row per document.

    Returns the id, `findings` (array of kind, start, end in code points, end
    exclusive) and nothing else of the input. Kinds `assign`, `access` and
    `hex` follow fixed patterns. Kind `random` marks other strings of 20 or
    more characters with fewer than `max_ratio` characters per token, alone or
    within a path or name, once known digests, UUIDs and numbers are set aside.
    Words between separators do not count as random, so web addresses and
    identifiers stay clean. Null text counts as empty and has no findings.
    Rows are independent: nothing is shuffled, and null or repeated ids each
    keep their row. Time grows with the length of a text, whatever it holds.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = bpe.encoding()
        size = cache(lambda token: len(encoding.decode_single_token_bytes(token)))

        def lengths(s: str) -> list[int]:
            cuts = range(0, len(s), _ENCODED_AT_ONCE)
            return [size(t) for k in cuts for t in encoding.encode_ordinary(s[k : k + _ENCODED_AT_ONCE])]

        for batch in batches:
            rows = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t or "", lengths, max_ratio)]
                for t in batch.column(1).to_pylist()
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["id", "findings"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(scan, f"id {kind}, findings array<struct<kind:string,start:bigint,end:bigint>>")
    return out.withColumnRenamed("id", id_col)


def summarise_findings(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per fixed kind, the digest of the fixed-pattern spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    return found.select(
        id_col,
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("findings", lambda x: x["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
    )
