"""The whole corpus pipeline on the small tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_follow_each_other(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()}
    ids = {r[0] for r in docs.select("doc_id").collect()}
    for k, (name, step) in enumerate(corpus_pipeline.STAGES):
        out = corpus_pipeline.stage(step(spark, docs, mid_dir), f"test-{k}")
        left = {r[0] for r in out.select("doc_id").collect()}
        assert left <= ids and left
        if k == 0:
            assert sum(labels.get(i) == 1 for i in ids - left) <= 0.02 * len(ids)
        if k < 4:
            assert out.columns == docs.columns
            docs, ids = out, left
    sizes = out.groupBy("sequence_id").sum("length").collect()
    assert left == ids and max(r[1] for r in sizes) <= 1024
