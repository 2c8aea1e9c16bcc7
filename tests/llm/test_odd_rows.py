"""Null and repeated ids, repeated rows and clashing column names in the operators that drop or repeat documents.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from siting.llm import exact_dedup, line_dedup, mixing, ngram_join

CLASHING = ["id", "of", "version", "digest", "copies", "mark", "repeated", "n_lines", "first", "_id", "row", "d", "found"]


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices([a + b for a in "bdfglmnprst" for b in ("an", "est", "olu", "iri", "emo")], k=n))


A, B, C, D = (prose(k) for k in range(4))
NEAR_A = A + " more"


def table(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.select("*", *[F.lit(7).alias(c) for c in CLASHING]).repartition(3)


def left(docs) -> Counter:
    return Counter((r["doc_id"], r["text"]) for r in docs.collect())


def test_exact_copies_with_odd_ids(spark):
    rows = [(3, A), (5, A), (5, B), (None, A), (None, C), (None, C + " "), (9, C), (None, None), (8, ""), (4, D), (4, D)]
    kept = exact_dedup.drop_exact_copies(table(spark, rows))
    assert left(kept) == Counter([(3, A), (5, B), (None, C), (None, C + " "), (8, ""), (4, D), (4, D)])
    assert kept.columns == ["doc_id", "text", *CLASHING]
    marked = exact_dedup.mark_exact_copies(table(spark, rows)).collect()
    assert len(marked) == len(rows) and all(r["kept"] is not None for r in marked)


def test_near_copies_with_odd_ids(spark):
    rows = [(3, A), (5, NEAR_A), (5, B), (None, B), (None, C), (None, C + " more"), (None, D), (7, D + " more"), (None, None), (6, "")]
    kept = left(ngram_join.drop_near_copies(table(spark, rows)))
    of_c = {(None, C), (None, C + " more")} & set(kept)
    assert len(of_c) == 1
    assert kept == Counter([(3, A), (5, B), (7, D + " more"), (None, None), (6, ""), *of_c])
    found = {(r["doc_id"], r["version"]): r["component_id"] for r in ngram_join.ngram_components(table(spark, rows)).collect()}
    assert Counter(found.values()) == Counter({3: 2, 5: 2, 7: 2, None: 3, 6: 1})


def test_repeated_lines_with_null_ids(spark):
    rows = [(None, f"{A}\n{B}"), (1, f"{NEAR_A}\n{C}"), (2, B), (2, D), (None, None)]
    kept = line_dedup.drop_repeated_lines(table(spark, rows))
    assert left(kept) == Counter([(None, f"{A}\n{B}"), (1, C), (2, D), (None, None)])
    assert kept.columns == ["doc_id", "text", *CLASHING]


def test_copies_of_repeated_ids(spark):
    mixed = spark.createDataFrame([(1, 2), (2, 0), (3, 1), (3, 2), (None, 1), (None, 1)], "doc_id long, copies int")
    rows = [(1, A), (2, B), (3, C), (3, D), (None, A), (None, B)]
    taken = mixing.take_copies(table(spark, rows), mixed)
    assert left(taken) == Counter({(1, A): 2, (3, C): 2, (3, D): 2, (None, A): 1, (None, B): 1})
    assert taken.columns == ["doc_id", "text", *CLASHING]


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages_take_odd_tables(spark, empty):
    rows = [] if empty else [(1, A), (1, A), (1, B), (None, C), (None, None), (4, ""), (5, NEAR_A)]
    docs = table(spark, rows).select("*", F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"))
    for name, step in corpus_pipeline.STAGES[1:]:
        out = corpus_pipeline.stage(step(spark, docs, ""), "odd")
        if name != "best-fit packing":
            assert out.columns == docs.columns
            docs = out
    assert {r["doc_id"] for r in docs.select("doc_id").collect()} == {r["doc_id"] for r in out.select("doc_id").collect()}
    assert (out.count() == 0) == empty
