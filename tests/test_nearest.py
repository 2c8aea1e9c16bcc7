"""Nearest places against brute force, and the site plans built on them."""

from __future__ import annotations

import json
import math
import os
import random
import subprocess
import sys

import pytest

from siting import catalog
from siting.operators.nearest import with_nearest
from tests.conftest import rows_as_bag


def _km(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def _check(got, points, places, other=False):
    """Each point's neighbour is as near as the nearest of all, and has the lowest id at that distance."""
    assert len(got) == len(points)
    for r in got:
        away = [(_km((r.latitude, r.longitude), p[1:]), p[0]) for p in places if not (other and p[0] == r.id)]
        if not away:
            assert r.nearest_id is None and r.distance_km is None
            continue
        nearest = min(away)[0]
        assert r.distance_km == pytest.approx(nearest, abs=1e-6)
        assert r.nearest_id == min(i for km, i in away if km <= nearest + 1e-7)


def _spots(rng, n, first=0):
    """Made-up places: around the globe, crowded within metres, along cell edges, repeated, at poles and date line."""
    corner = [(0.0, 0.0), (90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, 90.0), (35.0, 179.999), (35.0, -179.999)]
    kinds = [
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        lambda: (37 + rng.uniform(0, 1e-3), -121 + rng.uniform(0, 1e-3)),
        lambda: (37 + rng.randrange(3) * 1e-4, -121.0),
        lambda: rng.choice(corner),
    ]
    return [(first + i, *kinds[i % 4]()) for i in range(n)]


SCHEMA = "id long, latitude double, longitude double"


@pytest.mark.parametrize("other", [False, True])
def test_nearest_equals_brute_force(spark, other):
    rng = random.Random(5)
    places = _spots(rng, 300)
    points = places if other else _spots(rng, 300, 1000)
    got = with_nearest(spark.createDataFrame(points, SCHEMA), spark.createDataFrame(places, SCHEMA), other)
    _check(got.collect(), points, places, other)


def test_few_or_no_places(spark):
    point = spark.createDataFrame([(1, 35.0, -118.0), (2, None, -118.0)], SCHEMA)
    none = spark.createDataFrame([], SCHEMA)
    assert [r.nearest_id for r in with_nearest(point, none).collect()] == [None, None]
    assert [r.nearest_id for r in with_nearest(point, point, other=True).collect()] == [None, None]
    far = spark.createDataFrame([(9, -35.0, 62.0), (8, None, None)], SCHEMA)
    got = {r.id: r for r in with_nearest(point, far).collect()}
    assert got[1].nearest_id == 9 and got[1].distance_km == pytest.approx(math.pi * 6371) and got[2].nearest_id is None
    plan = with_nearest(point, far)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_few_rows_are_exchanged_for_each_spot(tmp_path):
    # A session of its own, which logs what its tasks exchange and never broadcasts, as with tables too large for it.
    code = (
        "import sys; from pyspark.sql import SparkSession, functions as F; from siting.operators.nearest import with_nearest\n"
        "conf = {'spark.ui.enabled': 'false', 'spark.eventLog.enabled': 'true', 'spark.eventLog.dir': sys.argv[1] + '/log',"
        " 'spark.eventLog.compress': 'false', 'spark.eventLog.rolling.enabled': 'false', 'spark.checkpoint.dir': sys.argv[1] + '/kept',"
        " 'spark.sql.autoBroadcastJoinThreshold': '-1', 'spark.sql.shuffle.partitions': '2'}\n"
        "s = SparkSession.builder.master('local[2]').config(map=conf).getOrCreate()\n"
        "spots = [s.range(20000).select('id', (F.rand(k) * 9 + 32).alias('latitude'), (F.rand(k + 1) * 9 - 124).alias('longitude'))"
        ".checkpoint() for k in (1, 3)]\n"
        "print('FOUND', with_nearest(*spots).where('distance_km < 100').count()); s.stop()"
    )
    (tmp_path / "log").mkdir()
    args = [sys.executable, "-c", code, str(tmp_path)]
    said = subprocess.run(args, capture_output=True, text=True, timeout=600, cwd=os.path.dirname(os.path.dirname(__file__)))
    assert "FOUND 20000" in said.stdout.splitlines(), said.stderr[-2000:]
    events = [json.loads(line) for log in (tmp_path / "log").iterdir() if log.suffix != ".crc" for line in log.read_text().splitlines()]
    written = [e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"] for e in events if e.get("Task Metrics")]
    assert 0 < sum(written) < 40 * 20000


def test_upgrade_site_plan_equals_brute_force(spark, mid_dir):
    got = catalog.upgrade_site_plan_job(spark, mid_dir).collect()
    stations = [r for r in catalog.dedupe_stations(spark, mid_dir).collect() if 32 <= r.latitude <= 42 and -125 <= r.longitude <= -114]
    fast = [(r.id, r.latitude, r.longitude) for r in stations if r.ev_dc_fast_num > 0]
    wanted = {r.id: r for r in stations if r.ev_dc_fast_num == 0 and r.ev_level2_evse_num >= 8}
    assert {r.id for r in got} == set(wanted)
    names = {r.county_fips: r.county for r in spark.read.parquet(f"{mid_dir}/county_dim.parquet").collect()}
    codes: dict = {}
    for z in spark.read.parquet(f"{mid_dir}/zip_crosswalk.parquet").collect():
        if z.county_fips in names:
            codes[z.zip] = min(z.county_fips, codes.get(z.zip, z.county_fips))
    scores: dict = {}
    for s in catalog.deduped_siting_scores(spark, mid_dir).collect():
        key = s.county.strip().lower()
        scores[key] = max(s.siting_score, scores.get(key, s.siting_score))
    for r in got:
        county = names.get(codes.get(wanted[r.id].zip))
        assert r.county == county
        assert r.siting_score == (None if county is None else pytest.approx(scores[county.lower()]) if county.lower() in scores else None)
        km, i = min((_km((r.latitude, r.longitude), f[1:]), f[0]) for f in fast)
        assert r.distance_km == pytest.approx(km, abs=1e-6) and r.nearest_dcfc_id == i
    low = -math.inf
    keys = [(-(low if r.siting_score is None else r.siting_score), -r.distance_km, r.id) for r in got]
    assert keys == sorted(keys)


def test_backups_equal_brute_force(spark, odd_dir):
    got = catalog.fast_charger_backup_job(spark, odd_dir).collect()
    now = catalog.station_history_job(spark, odd_dir).where(
        "valid_to IS NULL AND fuel_type_code = 'ELEC' AND state = 'CA' AND status_code IN ('E', 'T') AND ev_dc_fast_num > 0"
        " AND latitude BETWEEN 32 AND 42 AND longitude BETWEEN -125 AND -114"
    ).collect()
    assert rows_as_bag([(r.id, r.out_of_service) for r in got]) == rows_as_bag([(r.id, r.status_code == "T") for r in now])
    at = {r.id: (r.latitude, r.longitude) for r in now}
    for r in got:
        km, i = min((_km(at[r.id], at[o.id]), o.id) for o in now if o.status_code == "E" and o.id != r.id)
        assert r.backup_km == pytest.approx(km, abs=1e-6) and r.backup_id == i
