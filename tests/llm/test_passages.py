"""Repeated passages, planted into made-up prose at word positions."""

from __future__ import annotations

import random

import numpy as np

from siting.llm import paragraphs
from siting.llm.shingles import mix, shingle_runs


def prose(rng, n):
    words = []
    for k in range(n):
        words.append("".join(rng.choices("aeilnorstdu", k=rng.randint(2, 7))) + ("." if rng.random() < 0.1 or k == n - 1 else ""))
    return words


def least_hash(words, row):
    """What one of a band's two rows goes by, for one shingle."""
    hashes, _ = shingle_runs([[w.encode() for w in words]], 5)
    return int(mix(hashes ^ np.uint64(0x9E3779B97F4A7C15 * (row + 1) % 2**64))[0])


def test_planted_passages_are_found_and_nothing_else(spark):
    rng = random.Random(8)
    passage = prose(rng, 70)
    rows, holders = [], set()
    for i in range(120):
        text = prose(rng, rng.randint(30, 400))
        if i % 6 == 0:
            at = rng.randrange(len(text))
            text[at:at] = passage
            holders.add(i)
        rows.append((i, " ".join(text)))
    rows += [(200, None), (201, ""), (202, "short"), (203, "short"), (204, " \n ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = paragraphs.repeated_passages(docs).collect()
    texts = dict(rows)
    assert {r["doc_id"] for r in found} == holders - {0} and {r["keep_id"] for r in found} == {0}
    for r in found:
        assert " ".join(texts[r["doc_id"]][r["start"] : r["end"]].split()[-5:]) in " ".join(passage)


def test_near_copies_of_a_paragraph(spark):
    rng = random.Random(9)
    words = prose(rng, 1)[:0] + [w.rstrip(".") for w in prose(rng, 90)]
    changed = list(words)
    changed[45] = "changed"
    far = [w if k % 9 else "other" for k, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(far)), (2, " ".join(changed)), (None, " ".join(words))]
    found = paragraphs.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["keep_id"], r["start"]) for r in found] == [(2, 1, 0)]


def test_similar_paragraphs_meet_among_unlike_ones_of_their_bands(spark):
    rng = random.Random(10)
    plain = lambda n: [w.rstrip(".") for w in prose(rng, n)]
    # One phrase for each row of the bands, that is least there, so all paragraphs share all bands.
    phrases = [plain(5) for _ in range(20_000)]
    common = [min(phrases, key=lambda p: least_hash(p, row)) for row in range(2 * paragraphs.BANDS)]
    texts = [[w for phrase in common for w in phrase + plain(12)] for _ in range(40)]
    rows = [(k, " ".join(t)) for k, t in enumerate([*texts, [*texts[20][:-1], "changed"]])]
    found = paragraphs.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert [(r["doc_id"], r["keep_id"], r["start"]) for r in found] == [(40, 20, 0)]


def test_passage_inside_long_sentences(spark):
    rng = random.Random(11)
    plain = lambda n: [w.rstrip(".") for w in prose(rng, n)]
    passage = plain(60)
    rows = [(k, " ".join([*plain(12 + k), *passage, *plain(80)])) for k in range(20)] + [(k, " ".join(plain(150))) for k in range(20, 40)]
    found = paragraphs.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(1, 20))
    assert all(rows[r["doc_id"]][1][r["start"] : r["end"]].strip() in " ".join(passage) for r in found)


def test_recall_against_all_pairs(spark):
    # Made-up paragraphs with a copy each, in which some words are changed; all pairs are compared here.
    rng = random.Random(12)
    plain = lambda n: [w.rstrip(".") for w in prose(rng, n)]
    rows = []
    for k in range(400):
        words = plain(60)
        changed = list(words)
        for _ in range(rng.randrange(3)):
            changed[rng.randrange(60)] = "changed"
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(changed))]
    sets = [{tuple(t.split()[k : k + 5]) for k in range(56)} for _, t in rows]
    alike = {b for b in range(len(sets)) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    found = paragraphs.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    whole = {r["doc_id"] for r in found if r["end"] - r["start"] == len(rows[r["doc_id"]][1])}
    assert whole <= alike and len(whole) >= 0.97 * len(alike) > 150


def test_long_strings_keep_their_places():
    text = "x" * 3_000_000 + " " + "word " * 20 + "end."
    places = paragraphs.paragraph_places(text)
    assert places[0] == (0, 1 << 20) and max(b for _, b in places) == len(text)
    assert all(b - a <= 1 << 20 for a, b in places)


def test_no_documents(spark):
    assert paragraphs.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
