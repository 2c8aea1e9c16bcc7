"""Collocations against a plain count of all phrases, and quotient filters against counters."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from siting.llm import collocations, quotient_filter as qf


def _mine_plainly(rows, least=30, top=2000):
    f: dict = {}
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = f.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            for size in range(1, 5):
                own.update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, own in f.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        candidates = {p: c for p, c in own.items() if len(p) > 1 and c >= least}
        gone = set()
        for p, c in candidates.items():
            for size in range(2, len(p)):
                gone |= {q for k in range(len(p) - size + 1) if 100 * c >= 80 * own[q := p[k : k + size]]}
        found = []
        for p in candidates.keys() - gone:
            a = candidates[p]
            score, _, l, r = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        found.sort()
        out += [(lang, k, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(found[:top], 1)]
    return sorted(out)


def _texts(rng, n):
    """Made-up texts of few words, so that many phrases are frequent, with fixed phrases and odd characters."""
    words = ["A", "b", "ç", "Éa", "d'e", "\x1c", "\x00f", "日本", "G　h"]
    fixed = ["New york city hall", "in spite of", "b b b b b"]
    for _ in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randrange(40))]
        yield rng.choice(["en", "en", "de", None, "und"]), "".join(p + rng.choice([" "] * 8 + ["\t ", ", ", "\r\n", "."]) for p in parts)


@pytest.mark.parametrize("least, top", [(30, 2000), (2, 25)])
def test_equals_plain_count(spark, monkeypatch, least, top):
    monkeypatch.setattr(collocations, "_CHUNK", 1000)
    monkeypatch.setattr(collocations, "_HELD", 500)
    monkeypatch.setattr(collocations, "_WORDS_PER_BUCKET", 1000)
    rows = [*_texts(random.Random(least), 600), ("en", None), ("en", ""), (None, " ,. "), ("xx", "one two three")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    got = collocations.mine_collocations(docs, least, top)
    assert sorted(tuple(r) for r in got.collect()) == _mine_plainly(rows, least, top)


def test_no_documents(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_filters_lose_nothing():
    rng = np.random.default_rng(4)
    for size in (1, 2, 4):
        grams = rng.integers(0, 2**64, (size, 50), dtype=np.uint64)[:, rng.integers(0, 50, 3000)]
        parts = [grams[:, k::3] for k in range(3)]
        filters = [qf.combine(qf.permute(p), p[1:], np.ones(p.shape[1], np.int64)) for p in parts]
        mixed, others, counts = qf.merge([qf.from_bytes(qf.to_bytes(f)) for f in filters])
        codes = np.concatenate((qf.first_codes(mixed, others)[None], others))
        assert dict(zip(map(tuple, codes.T.tolist()), counts.tolist())) == Counter(map(tuple, grams.T.tolist()))


def test_entries_that_share_a_mixed_number_stay_apart():
    mixed, others = np.zeros(4, np.uint64), np.array([[1, 2, 1, 2]], np.uint64)
    assert qf.combine(mixed, others, np.array([1, 2, 4, 8]))[2].tolist() == [5, 10]
