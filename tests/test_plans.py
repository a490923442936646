"""Physical plans: no Python in the hot path, no nested loops in lookups, pruned scans."""

from __future__ import annotations

import pytest

from staystar.plans import jobs
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark):
    from staystar.plans.pipeline import WarehouseModel
    from staystar.sources.raw import read_sources
    return WarehouseModel(read_sources(spark, data_dir("sf0.001")))


def test_no_python_udfs(model):
    for df in (model.fact, model.mart_listing_neighbourhood, model.mart_host_neighbourhood):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_fact_lookups_are_not_nested_loops(model):
    text = plan_text(model.fact)
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_top1_steps_limit_before_the_shuffle(spark):
    text = plan_text(jobs.current_hosts(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_scan_reads_only_needed_columns(spark):
    from staystar.sources.raw import read_sources
    from staystar.plans import silver
    src = read_sources(spark, data_dir("sf0.001"))
    text = plan_text(silver.census_medians(src.census_g02).select("lga_code"))
    assert "ReadSchema: struct<lga_code_2016:string>" in text
