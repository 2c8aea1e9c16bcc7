"""Repeated lines against a comparison of all pairs, on made-up lines."""

from __future__ import annotations

import random

import pytest

from siting.llm import line_dedup


def made_up_documents():
    rng = random.Random(5)
    words = ["w%d" % int(rng.paretovariate(0.6)) for _ in range(4000)]
    lines = [rng.choices(words, k=rng.randint(1, 30)) for _ in range(250)]
    docs = [(1, None), (2, ""), (3, " \n\t\n"), (4, "a b c d\r\n\n a  b c d "), (5, "a b c d e\nx"), (6, "x")]
    for i in range(10, 150):
        text = []
        for _ in range(rng.randint(1, 6)):
            line = list(rng.choice(lines))
            for _ in range(rng.randint(0, 3)):
                line[rng.randrange(len(line))] = rng.choice(words)
            text.append(" ".join(line))
        docs.append((i, "\n".join(text)))
    return docs


def expected(docs, percent):
    seen, found = [], {}
    for i, text in docs:
        for k, line in enumerate((text or "").split("\n")):
            s = set(line.split())
            if s:
                found.setdefault(i, [])
                if any(len(s & t) * 100 >= percent * len(s | t) for t in seen):
                    found[i].append(k)
                seen.append(s)
    return found


@pytest.mark.parametrize("percent", [80, 60])
def test_lines_that_an_earlier_one_matches(spark, percent):
    docs = made_up_documents()
    df = spark.createDataFrame(docs + docs[20:22], "doc_id long, text string").repartition(5)
    got = line_dedup.repeated_lines(df, percent).collect()
    assert {r["doc_id"]: r["repeated"] for r in got} == expected(docs, percent)
    assert len(got) == len({r["doc_id"] for r in got})


def test_removal_keeps_other_lines_and_columns(spark):
    rows = [(1, "one two\n\nthree", "a"), (2, "three\nfour  five", "b"), (3, "three", "c"), (4, None, "d"), (4, "six", "e"), (5, " ", "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    left = line_dedup.drop_repeated_lines(df)
    assert left.columns == df.columns
    assert sorted(map(tuple, left.collect()), key=lambda r: r[2]) == [rows[0], (2, "four  five", "b"), *rows[3:]]


def test_no_documents(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
