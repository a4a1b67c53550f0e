"""Tests for physical plan properties that affect job scalability."""

import contextlib
import io
import re

import pytest

from kerbline.dataset import Dataset
from kerbline.operators.gold import aggregate_area_totals
from kerbline.operators.silver import clean_collisions
from kerbline.plans import incremental
from kerbline.plans.layers import build_silver_collisions
from kerbline.queries import amendments, analytics, layers, reports
from kerbline.sources.writers import month_partition_filter
from tests.builders import crash, raw_crashes
from tests.comparison import assert_rows


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.fixture
def folder(sample_root):
    return str(sample_root / "sf0.001")


def test_gold_shuffles_crashes_once_and_aggregates_before_joins(spark, folder):
    nodes = operators(Dataset(spark, folder).gold())
    crash_branch = nodes[: nodes.index("Scan", 1)]
    assert [
        node for node in crash_branch if "Aggregate" in node or "Exchange" in node
    ] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert [node for node in nodes if "Join" in node] == ["BroadcastHashJoin"] * 2


def test_lookups_use_sort_merge_join_above_broadcast_threshold(spark, folder, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "1")
    nodes = operators(layers.enrich_collisions(spark, folder))
    assert [node for node in nodes if "Join" in node] == ["SortMergeJoin"] * 2


def test_report_prunes_columns_and_pushes_down_date_filter(spark, folder):
    plan = get_query_plan(reports.monthly_trend(spark, folder))
    assert (
        "struct<crash_date:string,borough:string,zip_code:string,number_of_persons_injured:string>"
        in plan
    )
    assert "GreaterThanOrEqual(date,2020-01-01)" in plan


def test_strict_cleaning_parses_counts_before_generate_node(spark, folder):
    plan = get_query_plan(clean_collisions(Dataset(spark, folder).raw()))
    assert plan.rindex("regexp_extract") < plan.index(") Generate")


def test_strict_and_lenient_cleaning_match_without_invalid_dates(spark):
    dirty_row = crash(1, injured=" 2", killed="x", borough=None, zip_code=None)
    raw_df = raw_crashes(
        spark,
        [dirty_row, dirty_row, crash(2, None), crash(3, injured=None, borough="")],
    )
    strict_df = clean_collisions(raw_df)
    lenient_df = clean_collisions(raw_df, on_invalid="drop")
    assert strict_df.dtypes == lenient_df.dtypes and strict_df.count() == 3
    assert_rows(strict_df, lenient_df.collect())


def test_silver_scan_prunes_year_and_month_partitions(spark, tmp_path):
    silver_df = build_silver_collisions(spark, raw_crashes(spark, [crash(1)]), tmp_path)
    assert re.search(
        r"PartitionFilters: .*year#\d+ >= 2020",
        get_query_plan(aggregate_area_totals(silver_df)),
    )
    assert re.search(
        r"PartitionFilters: .*202401",
        get_query_plan(silver_df.filter(month_partition_filter([(2024, 1)]))),
    )


def test_incremental_refresh_reads_full_rows_only_from_affected_partitions(
    spark, folder, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        incremental,
        "replace_months",
        lambda gold_df, *_: plans.append(get_query_plan(gold_df)),
    )
    amendments.incremental_gold_refresh(spark, folder)
    scans = [
        node
        for node in plans[0].split("\n\n")
        if "Scan parquet" in node and "/published" in node
    ]
    assert scans and all("PartitionFilters" in scan for scan in scans)
    assert "collisions_raw" not in plans[0]


def test_duplicate_reports_are_partially_aggregated_before_shuffle(spark, folder):
    nodes = operators(analytics.reporting_delay_triangle(spark, folder))
    assert nodes[nodes.index("Exchange") - 1] == "HashAggregate"


def test_rankings_apply_top_n_limit_per_task(spark, folder):
    assert (
        operators(analytics.top_zips_per_borough(spark, folder)).count(
            "WindowGroupLimit"
        )
        == 2
    )
    assert "TakeOrderedAndProject" in operators(
        analytics.dangerous_intersections(spark, folder)
    )
