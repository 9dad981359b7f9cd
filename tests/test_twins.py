"""Every job against its DuckDB twin, on the smallest tables and on the odd tables."""

from __future__ import annotations

import pytest

from compare import duckdb_result, same_rows
from reelstats.plans import exploration, ingest, modelling
from reelstats.plans.twin_sql import all_twins

JOBS = {}
for module in (exploration, ingest, modelling):
    for name in all_twins():
        job = getattr(module, name, None)
        if job is not None and job.__module__ == module.__name__:
            JOBS[name] = job

# The odd tables carry nulls, repeated rows and repeated keys, which every job must handle.
ODD_JOBS = sorted(all_twins())


def test_every_twin_has_a_job():
    assert set(all_twins()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(all_twins()))
def test_job_matches_twin(spark, tiny_dir, name):
    got = JOBS[name](spark, tiny_dir).toPandas()
    want = duckdb_result(tiny_dir, all_twins()[name])
    assert same_rows(got, want) is None, same_rows(got, want)


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_twin_on_odd_tables(spark, odd_dir, name):
    got = JOBS[name](spark, odd_dir).toPandas()
    want = duckdb_result(odd_dir, all_twins()[name])
    assert same_rows(got, want) is None, same_rows(got, want)
