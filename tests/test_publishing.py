"""Tables published by name, and raw snapshots: whole replacement, stopped runs, records kept as received."""

from __future__ import annotations

import csv
import glob
import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from siting import catalog
from siting.plans import jobs
from siting.sources import tables
from siting.sources.outputs import lasting_dir, publish, put_in_place, write_csv
from siting.sources.raw import read_raw_snapshots, save_raw_snapshots
from siting.sources.schemas import STATION_PAGES
from tests.conftest import rows_as_bag
from tests.test_pages import RUN1, RUN2, _py_records


def _by_name(path: str) -> list[dict]:
    """The table at a path as another program reads it: Python's own CSV reader over the files in the folder."""
    rows = []
    for name in sorted(glob.glob(f"{path}/*.csv")):
        with open(name, newline="", encoding="utf-8") as f:
            rows += csv.DictReader(f)
    return rows


def test_a_table_is_replaced_whole(spark, tmp_path):
    odd = 'Café "Nord"\nLot, 2'
    publish(spark.createDataFrame([(1, odd), (2, None)], "id int, name string"), str(tmp_path), "sites")
    assert sorted((r["id"], r["name"]) for r in _by_name(f"{tmp_path}/sites")) == [("1", odd), ("2", "")]
    write_csv(spark.createDataFrame([(3, "x")], "id int, name string"), f"{tmp_path}/sites")
    assert _by_name(f"{tmp_path}/sites") == [{"id": "3", "name": "x"}]


def test_a_large_part_is_cut_into_files(spark, tmp_path):
    # One task writes all rows, but a file is read whole by one task, so none may hold them all.
    publish(spark.range(500_001).coalesce(1), str(tmp_path), "sites")
    sizes = [os.path.getsize(f) for f in glob.glob(f"{tmp_path}/sites/*.csv")]
    assert max(sizes) < sum(sizes) / 2
    assert sorted(int(r["id"]) for r in _by_name(f"{tmp_path}/sites")) == list(range(500_001))


def test_a_failed_run_leaves_the_earlier_table(spark, tmp_path):
    publish(spark.range(3), str(tmp_path), "sites")
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise("a").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(failing, str(tmp_path), "sites")
    assert len(_by_name(f"{tmp_path}/sites")) == 3


def test_a_run_stopped_between_both_moves_is_put_back(spark, tmp_path):
    publish(spark.range(3), str(tmp_path), "sites")
    with pytest.raises(Exception, match="nothing"):
        put_in_place(spark, f"{tmp_path}/nothing", f"{tmp_path}/sites", f"{tmp_path}/_replaced/sites/1")
    assert len(_by_name(f"{tmp_path}/sites")) == 3
    os.makedirs(f"{tmp_path}/_replaced/sites", exist_ok=True)
    os.rename(f"{tmp_path}/sites", f"{tmp_path}/_replaced/sites/2")  # as a stop after the first move leaves it
    failing = spark.range(1).select(F.raise_error(F.lit("stopped")).cast("string").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(failing, str(tmp_path), "sites")
    assert len(_by_name(f"{tmp_path}/sites")) == 3


def test_published_tables_and_their_port_totals(spark, odd_dir):
    for _ in range(2):  # the second call replaces what the first wrote
        got = {r.output_name: r for r in catalog.publish_outputs_job(spark, odd_dir).collect()}
    clean = catalog.clean_stations(spark, odd_dir).collect()
    ports = sum(r.ev_level2_evse_num + r.ev_dc_fast_num for r in clean)
    assert len(got) == 6 and got["stations_ca"].row_count == len(clean)
    assert got["ev_summary_by_county"].ports_difference == got["ev_summary_by_region"].ports_difference == 0
    busy = catalog.busy_candidates(spark, odd_dir).agg(F.count("*"), F.sum("total_ports")).first()
    assert (got["station_busy_candidates"].row_count, got["station_busy_candidates"].ports_difference) == (busy[0], busy[1] - ports)
    scores = catalog.siting_scores(spark, odd_dir).agg(F.sum("level2_ports"), F.sum("dcfc_ports")).first()
    assert (got["ev_county_supply_vs_demand"].level2_ports, got["ev_county_supply_vs_demand"].dcfc_ports) == tuple(scores)
    assert got["ports_ca"].row_count == catalog.ports_table(spark, odd_dir).count()
    out = catalog.output_dir(spark, odd_dir, "publish_outputs_job").removeprefix("file:")
    assert len(_by_name(f"{out}/stations_ca")) == len(clean)


def test_another_session_finds_the_same_place(spark, odd_dir):
    # A fresh process with the same warehouse and nothing else.
    code = (
        "import sys; from pyspark.sql import SparkSession; from siting import catalog\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        ".config('spark.sql.warehouse.dir', sys.argv[1]).getOrCreate()\n"
        "print('PLACE', catalog.output_dir(s, sys.argv[2], 'some_job'))"
    )
    args = [sys.executable, "-c", code, spark.conf.get("spark.sql.warehouse.dir"), odd_dir]
    said = subprocess.run(args, capture_output=True, text=True, timeout=300, cwd=os.path.dirname(os.path.dirname(__file__)))
    assert f"PLACE {catalog.output_dir(spark, odd_dir, 'some_job')}" in said.stdout.splitlines()


def test_place_of_a_rewritten_file(spark, tmp_path):
    file = tmp_path / "pages"
    file.write_text("a")
    before = lasting_dir(spark, str(file), "job", by_file=True)
    assert before == lasting_dir(spark, str(file), "job", by_file=True)
    file.write_text("longer")
    assert before != lasting_dir(spark, str(file), "job", by_file=True)
    assert lasting_dir(spark, str(file), "job") != lasting_dir(spark, str(tmp_path), "job")


def _raw_lines(out: str, run) -> list[dict]:
    micros = int(run.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1e6)
    lines = []
    for name in glob.glob(f"{out}/raw_snapshots/run={micros}/*.txt"):
        with open(name, encoding="utf-8") as f:
            lines += [json.loads(line) for line in f]
    return lines


def test_raw_records_keep_every_key(spark, tmp_path):
    # Records made up for the test, with keys and values the flat table does not know.
    record = {"id": 1, "ev_connector_types": ["J1772", "CHADEMO"], "station_name": 'É "x"\n{y}', "new": {"a": [1, None]}, "zip": "01"}
    body = json.dumps({"total_results": 2, "fuel_stations": [record, None, 7, "{z", {"id": 2, "ev_dc_fast_num": 4.0}]}, indent=1)
    rows = [(1, RUN1, 0, RUN1, 200, body), (2, RUN1, 200, RUN1, 200, '{"fuel_stations": []}'), (3, RUN1, 400, RUN1, 503, body),
            (4, RUN2, 0, RUN2, 200, '{"fuel_stations": [{"id": 3}]}'), (5, RUN2, 0, RUN2, 200, body + "x")]
    pages = spark.createDataFrame(rows, STATION_PAGES)
    save_raw_snapshots(spark, pages, str(tmp_path))
    save_raw_snapshots(spark, pages.where("page_id <= 3"), str(tmp_path))  # one run again
    saved = sorted((p["fuel_stations"] for p in _raw_lines(str(tmp_path), RUN1)), key=len)
    assert saved == [[], [record, {"id": 2, "ev_dc_fast_num": 4.0}]]
    got = {r.id: r for r in read_raw_snapshots(spark, str(tmp_path)).collect()}
    assert {i: r.run_started_at for i, r in got.items()} == {1: RUN1, 2: RUN1, 3: RUN2}
    assert (got[1].ev_connector_types, got[1].station_name, got[1].zip) == ("J1772,CHADEMO", 'É "x"\n{y}', "01")
    assert got[2].ev_dc_fast_num == 4 and got[2].ev_connector_types is None


def test_snapshots_of_no_pages(spark, tmp_path):
    assert jobs.raw_snapshot_job(spark, spark.createDataFrame([], STATION_PAGES), str(tmp_path)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flat_table_from_snapshots_matches_python(spark, data_root, folder):
    for _ in range(2):
        got = catalog.raw_snapshot_job(spark, f"{data_root}/{folder}")
    pages = tables.station_pages(spark, f"{data_root}/{folder}")
    expected = [(p.run_started_at, *[s[c] for c in got.columns[1:]]) for p, s in _py_records(pages)]
    assert rows_as_bag(got.collect()) == rows_as_bag(expected)
