"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest

from tallyhouse.analysis.report import sales_report
from tallyhouse.operators import quantiles
from tallyhouse.plans.catalog import named_queries
from tallyhouse.sources.dataset import order_lines
from tests.compare import get_physical_plan


@pytest.fixture
def plan(spark, sample_dir):
    def explain(name, mode="formatted"):
        return get_physical_plan(
            named_queries()[name](spark, sample_dir("sf0.001")), mode
        )

    return explain


def count_parquet_scans(plan_text):
    return len(re.findall(r"^\(\d+\) Scan parquet", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("filter_region", "EqualTo(region,West)"),
        ("filter_category", "EqualTo(category,Technology)"),
        ("filter_sales", "GreaterThan(sales,1000.0000)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, condition):
    assert condition in re.search(r"PushedFilters: .*", plan(name)).group()


def test_totals_use_column_pruning_and_partial_aggregation(plan):
    plan_text = plan("sales_by_region")
    assert "ReadSchema: struct<region:string,sales:decimal(18,4)>" in plan_text
    assert "partial_sum" in plan_text


@pytest.mark.parametrize(
    "name", ["top_ten_products", "bottom_five_customers", "preview_head_tail"]
)
def test_top_k_avoids_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "column_profile",
        "describe_text",
        "approx_frequent_values",
        "dedup_report",
        "null_counts",
        "column_dependencies",
        "join_fanout_audit",
    ],
)
def test_profiles_use_single_scan_for_all_columns(plan, name):
    assert count_parquet_scans(plan(name)) == 1


def test_sales_report_uses_four_scans(spark, sample_dir):
    assert (
        count_parquet_scans(
            get_physical_plan(sales_report(order_lines(spark, sample_dir("sf0.001"))))
        )
        == 4
    )


def test_cube_uses_two_scans_excluding_totals_scan(plan):
    assert count_parquet_scans(plan("region_category_cube")) == 2


def test_quantile_sketch_preserves_scan_parallelism(spark):
    brackets_df = quantiles._estimate_brackets(
        spark.range(0, 1000, 1, 500), ["id"], [0.5]
    )
    assert "Coalesce" not in get_physical_plan(
        brackets_df
    ) and "splits=Some(500)" in get_physical_plan(brackets_df)


def test_csv_records_are_parsed_once_without_shuffle(plan):
    plan_text = plan("csv_scan")
    assert plan_text.count("from_csv") == 1 and "Exchange" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "clean_listings",
        "lines_above_avg",
        "monthly_trend_by_category",
        "region_category_cube",
    ],
)
def test_global_aggregates_avoid_cross_joins_and_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan(name))


@pytest.mark.parametrize("name", ["csv_scan", "csv_scan_latin1"])
def test_csv_parsing_codegen_stays_under_jit_method_size_limit(plan, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(name, "codegen"))
    assert max(map(int, method_sizes)) < 8000
