"""Test amendment merges, version history and incremental refreshes of the gold layer."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kerbline.operators import versions
from kerbline.operators.gold import build_daily_stats
from kerbline.plans import current, incremental
from kerbline.schemas import INJURED
from kerbline.sources import filesystem, writers
from tests.builders import (
    JOB_FAILURE,
    crash,
    list_data_files,
    day,
    holiday,
    raw_crashes,
    weather_reading,
    silver_crashes,
    silver_holidays,
    silver_weather,
    table,
    update,
)
from tests.comparison import assert_rows
from tests.failures import failing_call

REPORTS = [
    crash(1, "01/10/2024"),
    crash(1, "01/10/2024"),
    crash(2, "02/10/2024"),
    crash(3, "03/10/2024"),
    crash(4, "03/11/2024"),
    crash(5, "03/12/2024"),
    crash(6, None),
    crash(8, "03/13/2024"),
]
UPDATES = [
    update(10, 2, hours=1, when="04/01/2024"),
    update(11, 3, hours=-1, when="03/10/2024", injured=9),
    update(12, 4, hours=1, when="03/11/2024", injured=1),
    update(13, 4, hours=2, change_type="delete"),
    update(14, 5, hours=0, change_type="delete"),
    update(15, 5, hours=0, when="03/12/2024", injured=2),
    update(16, 6, hours=-1, when="03/20/2024"),
    update(17, 7, hours=5, when="pending"),
]
EXPECTED_MERGED_ROWS = [
    (1, None, day("2024-01-10"), 2024, 0),
    (2, 10, day("2024-04-01"), 2024, 0),
    (3, None, day("2024-03-10"), 2024, 0),
    (5, 15, day("2024-03-12"), 2024, 2),
    (6, None, None, None, 0),
    (7, 17, None, None, 0),
    (8, None, day("2024-03-13"), 2024, 0),
]
JANUARY_PARTITION = "year=2024/month=1"


def updates(spark, rows=UPDATES):
    return table(spark, "collision_updates", rows)


def read_current_rows(spark, table_path):
    return current.read_current(spark, table_path).select(
        "collision_id", "update_id", "date", "year", INJURED
    )


@pytest.fixture
def stored(spark, tmp_path):
    current.initialize_current_table(raw_crashes(spark, REPORTS), tmp_path)
    return tmp_path


@pytest.mark.parametrize(
    "batches",
    [[UPDATES * 2], [UPDATES[1::2], UPDATES[::2]], [UPDATES[::2], UPDATES[1::2]]],
)
def test_merge_keeps_latest_versions_regardless_of_batch_order(spark, stored, batches):
    base_files = list_data_files(stored / "merge=0")
    for batch in batches:
        current.merge_updates(updates(spark, batch), stored)
    assert_rows(read_current_rows(spark, stored), EXPECTED_MERGED_ROWS)
    assert base_files and list_data_files(stored / "merge=0") == base_files


def test_replayed_or_failed_merge_leaves_data_files_unchanged(spark, stored):
    current.merge_updates(updates(spark), stored)
    files = list_data_files(stored)
    current.merge_updates(updates(spark), stored)
    with pytest.raises(JOB_FAILURE):
        current.merge_updates(
            updates(spark).withColumn(
                "borough", F.raise_error("broken").cast("string")
            ),
            stored,
        )
    assert list_data_files(stored) == files


def test_merge_is_atomic_and_retryable_after_any_write_failure(
    spark, stored, monkeypatch
):
    before = read_current_rows(spark, stored).collect()
    for failure_point in [
        *[(DataFrameWriter, "parquet", n) for n in (1, 2, 3)],
        (filesystem, "rename"),
    ]:
        with failing_call(monkeypatch, *failure_point):
            current.merge_updates(updates(spark), stored)
        assert_rows(read_current_rows(spark, stored), before)
    current.merge_updates(updates(spark), stored)
    assert_rows(read_current_rows(spark, stored), EXPECTED_MERGED_ROWS)


def test_merge_directories_are_compacted_when_over_limit(spark, stored, monkeypatch):
    monkeypatch.setattr(current, "MAX_MERGE_FOLDERS", 2)
    for start in range(3):
        current.merge_updates(updates(spark, UPDATES[start::3]), stored)
    assert {path.name for path in stored.glob("merge=*")} == {"merge=0", "merge=3"}
    assert_rows(read_current_rows(spark, stored), EXPECTED_MERGED_ROWS)


def test_merge_prunes_unaffected_id_range_partitions(spark, tmp_path):
    current.initialize_current_table(
        raw_crashes(spark, [crash(1), crash(5 << current.ID_RANGE_BITS)]), tmp_path
    )
    (unaffected_file,) = tmp_path.glob("merge=0/id_range=5/part-*")
    unaffected_file.write_text("made unreadable for the test")
    current.merge_updates(updates(spark, [update(10, 1, hours=1)]), tmp_path)
    assert len(list_data_files(tmp_path / "merge=1")) == 1


def test_history_is_unchanged_when_hot_key_is_split_across_tasks(spark, many_tasks):
    hot_key_updates = [
        update(100 + i, 1, hours=i % 7 - 2, injured=i) for i in range(300)
    ]
    inputs = (
        versions.to_published_versions(raw_crashes(spark, REPORTS)),
        versions.to_amended_versions(
            updates(spark, UPDATES + hot_key_updates + hot_key_updates[:20])
        ),
    )
    single_window_history = versions.build_version_history(*inputs).collect()
    assert_rows(
        versions.build_version_history(*inputs, window_rows=1), single_window_history
    )


def test_amendments_rebuild_only_affected_months(spark, tmp_path, tmp_path_factory):
    reports = versions.to_published_versions(raw_crashes(spark, REPORTS))
    published = incremental.write_published_reports(
        reports, tmp_path_factory.mktemp("published")
    )
    two_holidays = [holiday("2024-04-01"), holiday("2024-04-01", types=["Bank"])]
    lookups = silver_holidays(spark, two_holidays), silver_weather(spark)
    incremental.write_monthly_gold(build_daily_stats(published, *lookups), tmp_path)
    january_files = list_data_files(tmp_path / JANUARY_PARTITION)

    for _ in range(2):
        months = incremental.refresh_amended_months(
            published, versions.to_amended_versions(updates(spark)), *lookups, tmp_path
        )
        assert months == {(2024, 2), (2024, 3), (2024, 4)}
        assert_rows(
            incremental.read_monthly_gold(spark, tmp_path).select(
                F.col("date").cast("string"), "total_accidents", INJURED
            ),
            [
                ("2024-01-10", 1, 0),
                ("2024-03-10", 1, 0),
                ("2024-03-12", 1, 2),
                ("2024-03-13", 1, 0),
                ("2024-04-01", 2, 0),
            ],
        )
    assert list_data_files(tmp_path / JANUARY_PARTITION) == january_files
    assert not (tmp_path / "year=2024/month=2").exists()
    assert writers.collect_distinct_months(spark.read.parquet(str(tmp_path))) == {
        (2024, 1),
        (2024, 3),
        (2024, 4),
    }


def test_late_and_duplicate_weather_rebuilds_only_affected_months(spark, tmp_path):
    collisions = silver_crashes(spark, REPORTS)
    holidays = silver_holidays(spark)
    initial_load = [weather_reading("2024-01-10"), weather_reading("2024-02-10")]
    old_weather = silver_weather(spark, initial_load)
    new_weather = silver_weather(
        spark,
        [
            *initial_load,
            weather_reading("2024-02-10"),
            weather_reading("2024-03-10"),
            weather_reading("2024-09-01"),
        ],
    )
    incremental.write_monthly_gold(
        build_daily_stats(collisions, holidays, old_weather), tmp_path
    )
    january_files = list_data_files(tmp_path / JANUARY_PARTITION)

    months = incremental.refresh_weather_months(
        collisions, holidays, old_weather, new_weather, tmp_path
    )
    assert months == {(2024, 2), (2024, 3), (2024, 9)}
    assert (
        incremental.refresh_weather_months(
            collisions, holidays, new_weather, new_weather, tmp_path
        )
        == set()
    )
    assert_rows(
        incremental.read_monthly_gold(spark, tmp_path),
        build_daily_stats(collisions, holidays, new_weather),
    )
    assert list_data_files(tmp_path / JANUARY_PARTITION) == january_files
