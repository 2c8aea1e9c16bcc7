"""Counting quotient filters over word n-grams: compact, sorted and lossless counters that merge by concatenation.

An n-gram is n word codes of 64 bits. An invertible mix turns the first code
into a number that depends on all of them, so n-grams spread evenly and yet
each can be told from that number and the other codes. Its highest 16 bits are
the quotient, which is stored once for all entries that share it; the rest is
the remainder and is stored in full.
"""

from __future__ import annotations

import numpy as np

from siting.llm.shingles import mix

QUOTIENT_BITS = 16
_LOW = np.uint64((1 << 64 - QUOTIENT_BITS) - 1)
_FACTORS = [np.uint64(pow(f, -1, 2**64)) for f in (0xC4CEB9FE1A85EC53, 0xFF51AFD7ED558CCD)]

#: Mixed first code, further codes (one row each) and counts, sorted by the first.
Filter = tuple[np.ndarray, np.ndarray, np.ndarray]


def _unmix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(33))
    for factor in _FACTORS:
        x = x * factor
        x = x ^ (x >> np.uint64(33))
    return x


def _offset(others: np.ndarray) -> np.ndarray:
    """A number that depends on all codes but the first."""
    offset = np.zeros(others.shape[1], np.uint64)
    for codes in others:
        offset = mix(offset + codes) + np.uint64(0x9E3779B97F4A7C15)
    return offset


def permute(codes: np.ndarray) -> np.ndarray:
    """The mixed number of each n-gram; `codes` has a row for each of the n places."""
    return mix(codes[0] + _offset(codes[1:]))


def first_codes(mixed: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The inverse: the first code of each n-gram."""
    return _unmix(mixed) - _offset(others)


def combine(mixed: np.ndarray, others: np.ndarray, counts: np.ndarray) -> Filter:
    """Sort entries and add up those of equal n-grams."""
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    new = (others[:, order][:, 1:] != others[:, order][:, :-1]).any(axis=0)
    if (same & new).any():  # different n-grams share a mixed number
        order = np.lexsort((*others, mixed))
        same = mixed[order][1:] == mixed[order][:-1]
        new = (others[:, order][:, 1:] != others[:, order][:, :-1]).any(axis=0)
    starts = np.flatnonzero(np.concatenate(([True], ~same | new)) if len(order) else np.zeros(0, bool))
    kept = order[starts]
    return mixed[kept], others[:, kept], np.add.reduceat(counts[order], starts) if len(starts) else counts


def to_bytes(entries: Filter) -> bytes:
    """A filter as bytes: quotients with the length of their runs, then remainders, further codes and counts."""
    mixed, others, counts = entries
    quotients, lengths = np.unique(mixed >> np.uint64(64 - QUOTIENT_BITS), return_counts=True)
    remainders = np.ascontiguousarray((mixed & _LOW).astype("<u8")).view("<u2").reshape(-1, 4)[:, :3]
    parts = (np.array([len(mixed), len(quotients), len(others)], "<u4"), quotients.astype("<u2"), lengths.astype("<u4"),
             remainders, others.astype("<u8"), counts.astype("<u4"))
    return b"".join(p.tobytes() for p in parts)


def from_bytes(data: bytes) -> Filter:
    n, m, width = np.frombuffer(data, "<u4", 3).tolist()
    parts, at = [], 12
    for kind, size in (("<u2", m), ("<u4", m), ("<u2", 3 * n), ("<u8", width * n), ("<u4", n)):
        parts.append(np.frombuffer(data, kind, size, at))
        at += parts[-1].nbytes
    quotients, lengths, remainders, others, counts = parts
    mixed = np.zeros((n, 4), "<u2")
    mixed[:, :3] = remainders.reshape(n, 3)
    mixed[:, 3] = np.repeat(quotients, lengths)
    return mixed.view("<u8").reshape(n), others.reshape(width, n), counts.astype(np.int64)


def merge(filters: list[Filter]) -> Filter:
    """One filter with the summed counts of several."""
    if len(filters) == 1:
        return filters[0]
    return combine(*(np.concatenate(parts, axis=-1) for parts in zip(*filters, strict=True)))
