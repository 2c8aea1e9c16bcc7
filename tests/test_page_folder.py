"""Streams over a page table stored as a folder, and distinct stations in small regions."""

from __future__ import annotations

from siting import catalog
from siting.sources import pages


def test_streams_read_one_file_and_a_folder(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/station_pages.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/station_pages.parquet")
    batch = pages.ingest_station_pages(table).count()
    for folder in (small_dir, str(tmp_path)):
        assert catalog.stream_station_pages(spark, folder).count() == batch > 0
    whole, parts = (catalog.stream_region_summary(spark, d).collect() for d in (small_dir, str(tmp_path)))
    assert sorted(map(repr, whole)) == sorted(map(repr, parts)) and whole
