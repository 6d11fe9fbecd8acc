"""Plan shape of the marts: no Python UDFs, no Cartesian products, filters
reach the scan; and results do not depend on partitioning."""

from __future__ import annotations

import pytest

from tests.compare import bag
from tryline.plans import checks, marts, reports
from tryline.plans.season import Season

MARTS = ["fact_team_match", "dim_player", "dim_team", "dim_stadium", "dim_position", "dim_date"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MARTS)
def test_mart_plans_stay_in_the_jvm(spark, sf001, name):
    text = plan_text(getattr(marts, name)(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text


def test_quality_report_plan_has_no_cartesian_product(spark, sf001):
    text = plan_text(checks.quality_report(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_window_filter_reaches_the_registry_scan(spark, sf001):
    text = plan_text(Season(spark, sf001, materialize="none").candidate_rows)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in text


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = bag(reports.league_table(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        after = bag(reports.league_table(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert before == after


def test_first_row_filter_reaches_the_match_file_scan(spark, sf001):
    text = plan_text(Season(spark, sf001, materialize="none").candidate_rows)
    assert "EqualTo(file_row,0)" in text


def test_lookups_are_broadcast_while_small(spark, sf001):
    s = Season(spark, sf001)
    text = plan_text(s.resolved)
    assert text.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(reports.player_name_variants(spark, sf001))
    read = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "ReadSchema: struct<player_id:string,name:string>" in read
