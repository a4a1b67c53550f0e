"""Tests for the full refresh, its data quality checks, its configuration and the CLI."""

import dataclasses
import json
from functools import partial
from pathlib import Path

import pytest

from kerbline import cli
from kerbline.config import CollisionLayout, ExportSource, load_config
from kerbline.plans.refresh import (
    STEPS,
    rebuild_gold,
    rebuild_silver,
    run_refresh,
    silver_paths,
)
from kerbline.plans.run_log import read_run_log
from kerbline.schemas import INJURED
from kerbline.session import default_settings
from tests.builders import JOB_FAILURE, day, holiday, write_table
from tests.comparison import assert_rows

CRASH_HEADER = "CRASH DATE,BOROUGH,ZIP CODE,HURT,DEAD,OTHER\n"
WEATHER_HEADER = "DATE,TMAX,TMIN,PRCP,SNOW,WT01,WT02\n"
EXPECTED = [(day("2024-01-01"), "01001", "Lantern Day", 10.0, 2, 3)]

CONFIG_TEMPLATE = """
bronze = "{root}/bronze"
silver = "{root}/silver"
gold = "{root}/gold"
collisions.path = "{root}/crashes.csv"
weather.path = "{root}/weather.csv"
holidays = {{ path = "{root}/feed", country = "XA", years = [2024] }}

[layout]
metrics = ["number_of_persons_injured", "number_of_persons_killed", "number_of_persons_injured"]

[layout.rename_map]
"CRASH DATE" = "crash_date"
"BOROUGH" = "borough"
"ZIP CODE" = "zip_code"
"HURT" = "number_of_persons_injured"
"DEAD" = "number_of_persons_killed"
"""


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def config(tmp_path):
    crashes = "01/01/2024,NORTH,01001,1,0,x\n1/1/2024,NORTH,01001, 2,,\n12/31/2019,,,0,0,\n,NORTH,,0,0,\n"
    (tmp_path / "crashes.csv").write_text(CRASH_HEADER + crashes)
    (tmp_path / "weather.csv").write_text(
        WEATHER_HEADER + "2024-01-01,100,50,0,0,0,0\n"
    )
    (tmp_path / "feed/2024").mkdir(parents=True)
    (tmp_path / "feed/2024/XA").write_text(json.dumps([holiday("2024-01-01")]))
    (tmp_path / "refresh.toml").write_text(CONFIG_TEMPLATE.format(root=tmp_path))
    return load_config(tmp_path / "refresh.toml")


def summary(gold_df):
    return gold_df.select(
        "date", "zip_code", "holiday_name", "max_temp", "total_accidents", INJURED
    )


def bytes_read_by_step(spark, config):
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    totals = [statistics.getLong("bytesRead")]
    run_refresh(
        spark, config, lambda step: totals.append(statistics.getLong("bytesRead"))
    )
    return {
        step: after - before for step, before, after in zip(STEPS, totals, totals[1:])
    }


def test_refresh_builds_gold_and_is_idempotent(spark, config, caplog):
    for _ in range(2):
        assert_rows(summary(run_refresh(spark, config)), EXPECTED)
    assert (
        caplog.messages.count("collisions has 1 nulls in 'CRASH DATE' among 4 rows")
        == 2
    )
    assert {path.name for path in Path(config.gold).iterdir()} == {
        "daily_stats.parquet",
        "daily_stats.csv",
    }


@pytest.mark.parametrize(
    "last_step", ["bronze_weather", "silver_collisions", "silver_weather"]
)
def test_interrupted_run_resumes_without_source_files(
    spark, config, tmp_path, last_step
):
    def fail_after_step(step):
        if step == last_step:
            raise SimulatedFailure

    with pytest.raises(SimulatedFailure):
        run_refresh(spark, config, fail_after_step)
    assert not Path(config.gold).exists()

    missing = ExportSource(str(tmp_path / "gone"))
    assert_rows(
        summary(
            run_refresh(
                spark, dataclasses.replace(config, collisions=missing, weather=missing)
            )
        ),
        EXPECTED,
    )
    assert spark.read.parquet(f"{config.silver}/collisions").count() == 3


def test_invalid_weather_reading_fails_run_before_gold(spark, config):
    Path(config.weather.path).write_text(WEATHER_HEADER + "2024-01-01,abc,50,0,0,0,0\n")
    with pytest.raises(JOB_FAILURE, match="abc"):
        run_refresh(spark, config)
    assert not Path(config.gold).exists()


def test_export_with_only_null_dates_warns_and_produces_empty_gold(
    spark, config, caplog
):
    Path(config.collisions.path).write_text(CRASH_HEADER + ",NORTH,,0,0,\n")
    assert run_refresh(spark, config).isEmpty()
    assert "collisions has 1 nulls in 'CRASH DATE' among 1 rows" in caplog.messages


def test_each_layer_rebuilds_from_stored_upstream_layer(spark, config, tmp_path):
    feed = [holiday("2024-05-01", "Kite Day"), holiday("2024-01-01")]
    (tmp_path / "feed/2024/XA").write_text(json.dumps(feed))
    run_refresh(spark, config)
    rebuild_config = dataclasses.replace(
        config, silver=str(tmp_path / "silver2"), gold=str(tmp_path / "gold2")
    )
    rebuild_silver(spark, rebuild_config)
    assert spark.read.parquet(f"{rebuild_config.silver}/holidays").count() == 2
    assert_rows(summary(rebuild_gold(spark, rebuild_config)), EXPECTED)


def test_run_log_retains_warnings_when_cleaning_fails(spark, config, tmp_path, caplog):
    # Synthetic export with an invalid date, a missing date and a truncated line.
    Path(config.collisions.path).write_text(
        CRASH_HEADER + '02/30/2024,,,,,\n,,,,,x\n1/1/2024,"NOR'
    )
    config = dataclasses.replace(config, run_log=str(tmp_path / "log"))
    for _ in range(2):
        with pytest.raises(JOB_FAILURE, match="02/30/2024"):
            run_refresh(spark, config)

    log_df = read_run_log(spark, config.run_log)
    outcomes = [
        ("warn", 2, 1),
        ("ok", 1, 0),
        ("ok", 1, 0),
        ("failed", None, None),
        *[("not_run", None, None)] * 3,
    ]
    expected = [
        (run, step, *outcome)
        for run in (1, 2)
        for step, outcome in zip(STEPS, outcomes)
    ]
    assert_rows(
        log_df.select("run_no", "step", "status", "row_count", "null_dates"), expected
    )
    steps = log_df.filter("run_no = 2").orderBy("step_no").collect()
    assert (
        steps[0].warnings == caplog.messages[-2:]
        and "1 damaged lines" in steps[0].warnings[0]
    )
    assert (
        "02/30/2024" in steps[3].error and steps[3].seconds > 0 and steps[3].started_at
    )


def test_run_log_adds_no_table_scans(spark, config, tmp_path):
    bytes_without_log = bytes_read_by_step(spark, config)
    bytes_with_log = bytes_read_by_step(
        spark, dataclasses.replace(config, run_log=str(tmp_path / "log"))
    )
    for step in ("silver_collisions", "silver_holidays", "silver_weather", "gold"):
        assert 0 < bytes_with_log[step] == bytes_without_log[step]


@pytest.mark.parametrize(
    ("crashes", "weather", "counts"),
    [
        (
            "1/1/2024,,,,,\n" * 2 + "2/1/2024,NORTH,,,,\n1/1/2019,,,,,\n,,,,,\n",
            "2024-01-01,,,,,,\n" * 2,
            [4, 3, 2, 3],
        ),
        (",,,,,\n", "2019-01-01,,,,,,\n,,,,,,\n", [0, 3, 0, 0]),
    ],
    ids=["repeats_and_nulls", "nothing_left"],
)
def test_run_log_row_counts_match_stored_tables(
    spark, config, tmp_path, crashes, weather, counts
):
    # Synthetic exports and holidays with duplicate rows and null dates.
    Path(config.collisions.path).write_text(CRASH_HEADER + crashes)
    Path(config.weather.path).write_text(WEATHER_HEADER + weather)
    feed = [
        holiday("2024-01-01"),
        holiday("2024-01-01"),
        holiday("2024-01-01", "Kite Day"),
        holiday(None),
    ]
    (tmp_path / "feed/2024/XA").write_text(json.dumps(feed))
    config = dataclasses.replace(config, run_log=str(tmp_path / "log"))

    gold_df = run_refresh(spark, config)
    silver_dfs = [
        spark.read.schema("date date").parquet(path)
        for path in silver_paths(config.silver).values()
    ]
    assert [df.count() for df in (*silver_dfs, gold_df)] == counts
    log_df = read_run_log(spark, config.run_log).filter("step_no > 3")
    assert_rows(log_df.select("step", "row_count"), list(zip(STEPS[3:], counts)))


def test_missing_date_column_warns_before_silver_fails(spark, config, caplog):
    Path(config.collisions.path).write_text("BOROUGH\nNORTH\n")
    with pytest.raises(ValueError, match="CRASH DATE"):
        run_refresh(spark, config)
    assert "collisions lacks its critical column 'CRASH DATE'" in caplog.messages


def test_quality_check_does_not_rescan_newly_ingested_data(spark, config):
    size = Path(config.collisions.path).write_text(
        CRASH_HEADER + f"1/1/2024,,,,,{'x' * 500}\n" * 10_000
    )
    # Expect two scans: one to detect malformed lines and one to copy the data.
    assert round(bytes_read_by_step(spark, config)["bronze_collisions"] / size) == 2


def test_each_run_reads_holiday_feed_once(spark, config, tmp_path):
    size = (tmp_path / "feed/2024/XA").write_text(
        json.dumps([holiday("2024-01-01")]) + " " * 100_000
    )
    for _ in range(2):
        assert round(bytes_read_by_step(spark, config)["bronze_holidays"] / size) == 1


@pytest.mark.parametrize(
    ("build", "message"),
    [
        (lambda: CollisionLayout(metrics=["unmapped"]), "unmapped"),
        (
            lambda: CollisionLayout(
                {"A": "crash_date", "B": "borough", "C": "borough"}, []
            ),
            "same name",
        ),
        (lambda: ExportSource("a.xls", "xls"), "xls"),
    ],
)
def test_invalid_config_is_rejected(build, message):
    with pytest.raises(ValueError, match=message):
        build()


def test_example_config_matches_default_layout():
    assert (
        load_config(Path(__file__).parents[1] / "refresh.example.toml").layout
        == CollisionLayout()
    )


def test_default_settings_respect_user_overrides_and_reset_on_exit(spark):
    overridden_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {overridden_key: "77", unset_key: "5"}):
        assert (
            spark.conf.get(overridden_key) != "77" and spark.conf.get(unset_key) == "5"
        )
    assert spark.conf.get(unset_key, None) is None


def test_cli_runs_refresh_report_list_and_query_commands(
    spark, config, tmp_path, sample_root, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["refresh", str(tmp_path / "refresh.toml")])
    cli.main(["report", config.gold])
    cli.main(
        ["report", config.gold, "--sql", "SELECT max(holiday_name) FROM gold_data"]
    )
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("severity_rate", "Lantern Day", "secondary_crashes")
    )

    cli.main(
        [
            "query",
            "top_holidays",
            str(sample_root / "sf0.001"),
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5
