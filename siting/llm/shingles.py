"""Vectorised hashing of word shingles inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_RNG = np.random.default_rng(20240131)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK_BYTES = 1 << 20
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, _BLOCK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
        if len(have) > 4 * _BLOCK_BYTES:  # made for one very long text: not kept
            _powers.pop(base)
    return have[:n]


def _word_hashes(joined: bytes) -> np.ndarray:
    """One hash for each word of `joined`, in which every word ends with one space."""
    text = np.frombuffer(joined, np.uint8)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE[text] * _power(_BASE, len(text)), out=sums[1:])
    ends = np.flatnonzero(text == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(text))[starts])


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its `width`-word shingles.

    A text of fewer words has one shingle, the whole of it; a text without
    words has none. Texts are hashed in blocks of about a megabyte.
    """
    block: list[list[bytes]] = []
    held = 0
    for text in texts:
        words = ascii_words(text)
        block.append(words)
        held += len(text or "")
        if held >= _BLOCK_BYTES:
            yield from _block_sets(block, width)
            block, held = [], 0
    yield from _block_sets(block, width)


def _block_sets(block: list[list[bytes]], width: int) -> Iterator[np.ndarray]:
    joined = b"".join(b" ".join(words) + b" " for words in block if words)
    hashes = _word_hashes(joined) if joined else np.zeros(0, np.uint64)
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        rolled += hashes[k : k + len(rolled)] * _PLACE[k]
    rolled = mix(rolled)
    at = 0
    for words in block:
        n = len(words)
        if n >= width:
            yield np.unique(rolled[at : at + n - width + 1])
        elif n:
            yield mix(np.array([(hashes[at : at + n] * _PLACE[:n]).sum(dtype=np.uint64) + np.uint64(n)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
        at += n


def shingle_runs(units: list[list[bytes]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all units in a row, repeats included, and where each unit begins.

    Every unit has at least one word; one of fewer than `width` words is one shingle.
    """
    hashes = _word_hashes(b"".join(b" ".join(words) + b" " for words in units))
    sizes = np.array([len(words) for words in units])
    first = np.cumsum(sizes) - sizes
    counts = np.maximum(1, sizes - width + 1)
    starts = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) - np.repeat(starts, counts) + np.repeat(first, counts)
    left = np.repeat(sizes, counts)
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    rolled = np.zeros(len(at), np.uint64)
    for k in range(width):
        rolled += np.where(left > k, padded[at + k] * _PLACE[k], np.uint64(k))
    return mix(rolled), starts
