"""Tests for the scheduled export loader, export diffs and file compaction."""

import itertools

import pytest
from pyspark.sql import functions as F

from kerbline.plans import compaction, export_loads
from kerbline.plans.export_diff import write_export_changes
from kerbline.schemas import COLLISION_FIELDS, INJURED, MONTH_KEYS, export_header
from kerbline.sources import filesystem
from tests.builders import (
    crash,
    list_data_files,
    day,
    download,
    raw_crashes,
    silver_holidays,
    silver_weather,
    table,
)
from tests.comparison import assert_rows
from tests.failures import failing_call

SMALL = 20_000


def make_csv_export(*dates):
    lines = [f"{date},9:00,NORTH,007,1,0,0,0,0,0,0,0,Glare" for date in dates]
    return "\n".join([",".join(map(export_header, COLLISION_FIELDS)), *lines])


def test_exports_are_loaded_exactly_once_despite_failures(spark, tmp_path, monkeypatch):
    def run_loader(num_downloads):
        attempts_df = table(spark, "collision_exports", downloads[:num_downloads])
        loader.run(attempts_df, silver_holidays(spark), silver_weather(spark))

    loader = export_loads.ExportLoader(spark, tmp_path)
    downloads = [
        download(1, make_csv_export("1/5/2024", "1/5/2024", "never", "3/1/2024")),
        download(2, make_csv_export("2/2/2024"), hour=1),
        download(3, make_csv_export("1/5/2024", "1/1/2019"), "b.csv"),
    ]
    run_loader(0)
    assert loader.gold().isEmpty()
    for num_downloads, failure_point in [
        (1, ("write_parquet", 3)),
        (3, ("replace_months", 2)),
    ]:
        with failing_call(monkeypatch, export_loads, *failure_point):
            run_loader(num_downloads)
    run_loader(3)
    files_before = list_data_files(tmp_path)
    run_loader(3)

    assert list_data_files(tmp_path) == files_before
    assert_rows(
        loader.gold().select("date", INJURED),
        [(day("2024-01-05"), 3), (day("2024-03-01"), 1)],
    )
    assert_rows(loader.silver().groupBy("load").count(), [(1, 3), (2, 2)])
    assert_rows(loader.quarantine().drop("line"), [("a.csv", 4, "invalid_date", 1)])


def test_applying_changes_to_old_export_reproduces_new_export(spark, tmp_path):
    old_df = raw_crashes(spark, [crash(1, None), crash(2), crash(3, zip_code=None)] * 2)
    new_df = raw_crashes(
        spark,
        [crash(1, None), crash(3, zip_code="", borough="north"), {"collision_id": 4}],
    )
    changes_df = write_export_changes(old_df, new_df, tmp_path)
    assert_rows(
        changes_df.select("collision_id", "change", "changed_columns"),
        [(2, "removed", []), (3, "changed", ["borough", "zip_code"]), (4, "added", [])],
    )
    columns = ["collision_id", *COLLISION_FIELDS]
    unchanged_df = (
        old_df.distinct().join(changes_df, "collision_id", "left_anti").select(columns)
    )
    assert_rows(
        unchanged_df.union(changes_df.filter("change_type = 'upsert'").select(columns)),
        new_df.select(columns),
    )


@pytest.fixture
def appended(spark, tmp_path):
    """Write a January partition (many small files, one large) and a February partition (one small file)."""
    for month, num_rows, num_files in [(1, 3000, 15), (1, 2000, 1), (2, 10, 1)]:
        df = spark.range(0, num_rows, numPartitions=num_files).selectExpr(
            "nullif(md5(string(id)), md5('7')) AS text"
        )
        month_df = df.withColumns({"year": F.lit(2024), "month": F.lit(month)})
        month_df.write.parquet(
            str(tmp_path / "silver"), mode="append", partitionBy=list(MONTH_KEYS)
        )
    return tmp_path / "silver"


def test_compaction_merges_only_small_files_and_is_idempotent(spark, appended):
    rows = spark.read.parquet(str(appended)).collect()
    files_before = list_data_files(appended)
    assert compaction.compact_months(spark, appended, SMALL) == {(2024, 1)}
    files_after = list_data_files(appended)
    sizes = [(appended / name).stat().st_size for name in files_after - files_before]
    assert (
        len(files_before & files_after) == 2
        and len(sizes) > 1
        and all(SMALL <= size <= 4 * SMALL for size in sizes)
    )
    assert_rows(spark.read.parquet(str(appended)), rows)
    assert (
        compaction.compact_months(spark, appended, SMALL) == set()
        and list_data_files(appended) == files_after
    )


def test_failed_compaction_is_rolled_back(spark, appended, monkeypatch):
    files_before = list_data_files(appended)
    with failing_call(monkeypatch, filesystem, "rename", 18):
        compaction.compact_months(spark, appended, SMALL)
    assert list_data_files(appended) == files_before and not list(
        appended.glob("*.json")
    )


def test_next_compaction_recovers_from_failed_rollback(spark, appended, monkeypatch):
    def rename_with_outage(*args):
        if next(call_counter) >= 17:
            raise ConnectionError
        original_rename(*args)

    rows = spark.read.parquet(str(appended)).collect()
    original_rename = filesystem.rename
    call_counter = itertools.count()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(filesystem, "rename", rename_with_outage)
        compaction.compact_months(spark, appended, SMALL)
    assert compaction.compact_months(spark, appended, SMALL) == {(2024, 1)}
    assert_rows(spark.read.parquet(str(appended)), rows)
