"""Plan shape: no Python evaluation, no cartesian products, cleaners without exchanges."""

from __future__ import annotations

import pytest

from feedlens.plans import from_tables
from feedlens.plans.sql import QUERIES


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [q for q in QUERIES if hasattr(from_tables, q)])
def test_no_python_or_cartesian(spark, tables_small, name):
    plan = physical_plan(getattr(from_tables, name)(spark, tables_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


@pytest.mark.parametrize("name", ["clean_pin", "clean_geo", "clean_user"])
def test_cleaners_do_not_shuffle(spark, tables_small, name):
    plan = physical_plan(getattr(from_tables, name)(spark, tables_small))
    assert "Exchange" not in plan


def test_rank_filters_use_window_group_limit(spark, tables_small):
    plan = physical_plan(from_tables.top_category_by_country(spark, tables_small))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, tables_small):
    plan = physical_plan(from_tables.users_joined_by_year(spark, tables_small))
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize("name", [q for q in QUERIES if hasattr(from_tables, q)])
def test_each_message_is_parsed_once(spark, tables_small, name):
    plan = physical_plan(getattr(from_tables, name)(spark, tables_small))
    assert plan.count("from_json(") == plan.count("FileScan"), plan


def test_producer_never_broadcasts_source_rows(spark, tables_small):
    from feedlens.sources import publish
    from feedlens.sources.tables import read_sources

    sources = read_sources(spark, tables_small)
    plan = physical_plan(publish.sampled_records(spark, sources, 50))
    # One sort-merge join per feed: the source rows are shuffled, never broadcast.
    assert plan.count("SortMergeJoin") >= 3, plan
