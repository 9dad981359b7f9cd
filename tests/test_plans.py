"""Physical-plan checks: pruning, pushdown, aggregation strategy and where Python runs."""

from __future__ import annotations

import re

import pytest

from reelstats.operators.cleaning import clean_ratings
from reelstats.plans import exploration, ingest, modelling, stages
from reelstats.sources import tables as T
from reelstats.sources.archives import RATINGS_MEMBER, member_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_group_means_read_only_the_needed_columns(spark, tiny_dir):
    plan = plan_of(exploration.avg_by_hour(spark, tiny_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) <= {"rating:double", "hour:int"} for s in schemas)


def test_split_sides_prune_partitions(spark, tiny_dir):
    plan = plan_of(stages.side(spark, tiny_dir, "test"))
    assert "PartitionFilters: [isnotnull(split" in plan and "test" in plan


def test_cleaning_is_one_hash_aggregate(spark, tiny_dir):
    plan = plan_of(clean_ratings(T.ratings(spark, tiny_dir)))
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan and "Window" not in plan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    for part in ("IsNotNull(userId)", "IsNotNull(movieId)", "In(rating",
                 "GreaterThanOrEqual(timestamp,1)", "LessThanOrEqual(timestamp,4102444799)"):
        assert part in pushed


def test_cleaning_deals_ratings_out_before_it_reduces_them(spark, tiny_dir):
    # Nearly every pair is rated once, so reducing first would hold a task's whole input.
    plan = clean_ratings(T.ratings(spark, tiny_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


@pytest.mark.parametrize("job", [
    modelling.lambda_sweep, modelling.final_validation, modelling.predict_ratings,
    exploration.user_activity_profile, exploration.hist_user_mean, ingest.validate_ratings,
    ingest.ingest_rating_lines, modelling.rmse_by_item_support])
def test_relational_jobs_run_no_python(spark, tiny_dir, job):
    plan = plan_of(job(spark, tiny_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_archive_scan_runs_python_once_per_batch(spark, tiny_dir):
    plan = plan_of(member_lines(T.archives(spark, tiny_dir).where("path <> ''"), RATINGS_MEMBER))
    # Archives of unique and of repeated paths are each opened in the one Python step.
    assert len(re.findall(r"^\(\d+\) MapInPandas", plan, re.M)) == 1


def test_no_unpartitioned_window_over_ratings(spark, tiny_dir):
    for job in (modelling.nested_split, modelling.stratified_split, ingest.clean_ratings,
                exploration.enrich_ratings, ingest.upsert_ratings):
        plan = plan_of(job(spark, tiny_dir))
        for line in plan.splitlines():
            if line.startswith("Arguments: [") and "windowspecdefinition" in line:
                assert "windowspecdefinition(" in line
                spec = line.split("windowspecdefinition(", 1)[1]
                assert not spec.startswith("specifiedwindowframe"), line
