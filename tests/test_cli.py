"""The command-line runner exposes every catalog query and commits results."""

from __future__ import annotations

import inspect

from siting import catalog
from siting.__main__ import available_queries, main
from siting.sources.outputs import read_output


def test_every_query_is_available():
    defined = {name for name, f in inspect.getmembers(catalog, inspect.isfunction) if f.__module__ == catalog.__name__}
    helpers = {name for name in defined if name.startswith("_")} | {"output_dir"}
    assert set(available_queries()) == defined - helpers


def test_run_and_commit(spark, small_dir, tmp_path):
    main(["region_summary", small_dir, "--out", str(tmp_path)])
    assert read_output(spark, str(tmp_path), "region_summary").count() > 0
