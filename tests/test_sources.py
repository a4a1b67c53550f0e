"""Tests for readers, writers, raw data ingestion and the holiday feed."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation
from pyspark.sql import functions as F

from kerbline.config import HolidaySource
from kerbline.plans.quarantine import load_exports
from kerbline.schemas import COLLISION_FIELDS, MONTH_KEYS, export_header
from kerbline.sources import (
    exports,
    filesystem,
    holiday_feed,
    readers,
    scratch,
    writers,
)
from kerbline.sources.csv_lines import MalformedCsvError
from tests.builders import (
    JOB_FAILURE,
    list_data_files,
    day,
    download,
    holiday,
    list_partitions,
    table,
    write_table,
)
from tests.comparison import assert_rows
from tests.failures import failing_call

# The corrupt files and responses in this module are synthetic test data.
EDGE_CASE_STRINGS = [
    "",
    None,
    " a ",
    "\t",
    "007",
    'say "hi"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "back\\",
    "#",
    "Mør",
    "null",
]
MONTHLY_SCHEMA = "value int, year int, month int"


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    df = table(
        spark,
        "text string, number int",
        [(text, number) for number, text in enumerate(EDGE_CASE_STRINGS)],
    )
    writers.write_csv(df, tmp_path)
    assert_rows(readers.read_csv_export(spark, tmp_path, df.schema), df)


def test_write_with_observation_still_splits_skewed_partition(
    spark, settings, tmp_path
):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "2024 AS year", "if(id % 100 = 0, 2, 1) AS month"
    )
    observation = Observation()
    stored_df = writers.replace_table(df, tmp_path / "table", MONTH_KEYS, observation)
    assert observation.get["row_count"] == stored_df.count() == 40_000
    assert len(list_data_files(tmp_path / "table/year=2024/month=1")) > 1


def test_schema_inference_parses_padded_numbers_and_keeps_dates_and_times_as_strings(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "whole,real,time,day,mixed,none\n  1,1,14:30,2024-01-01,1,\n,2.5,9:00,,x,\n"
    )
    inferred_df = readers.read_csv_inferred(spark, tmp_path)
    assert [data_type for _, data_type in inferred_df.dtypes] == [
        "bigint",
        "double",
        *["string"] * 4,
    ]
    assert_rows(inferred_df.select("whole", "real"), [(1, 1.0), (None, 2.5)])
    assert_rows(
        readers.read_csv_typed(spark, tmp_path, {"mixed": "int"}).select("mixed"),
        [(1,), (None,)],
    )


def test_mismatched_csv_headers_do_not_misalign_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("BOROUGH,ZIP CODE\nNORTH,007\n")
    (tmp_path / "b.csv").write_text("ZIP CODE,BOROUGH\n007,NORTH\n")
    with pytest.raises(MalformedCsvError, match="different headers"):
        readers.read_csv_text(spark, tmp_path).collect()
    parsed_df = exports.read_exports(exports.read_files_as_downloads(spark, tmp_path))
    assert_rows(parsed_df.select("borough", "zip_code"), [("NORTH", "007")] * 2)


@pytest.mark.parametrize(
    ("note", "is_split"), [("one, line", True), ("two\nlines", False)]
)
def test_csv_file_is_split_across_partitions_unless_multiline(
    spark, tmp_path, settings, note, is_split
):
    settings("spark.sql.files.maxPartitionBytes", "200")
    (tmp_path / "a.csv").write_text("\ufeffid,note\r\n" + f'1,"{note}"\r\n' * 50)
    df = readers.read_csv_text(spark, tmp_path, multi_line=not is_split)
    assert_rows(df.select("id", "note"), [("1", note)] * 50)
    assert (df.selectExpr("spark_partition_id()").distinct().count() > 1) == is_split


@pytest.mark.parametrize("read", [readers.read_json_array, readers.read_json_records])
@pytest.mark.parametrize(
    "text",
    ['[{"date": "a"}, {"da', "[{}] [{}]", '{"date": "a"}\n{"da', "{} {}", "{},{}"],
)
def test_partially_parseable_json_is_rejected(spark, tmp_path, read, text):
    (tmp_path / "a.json").write_text(text)
    with pytest.raises(JOB_FAILURE, match="a.json is not one JSON array"):
        read(spark, tmp_path, "date string").collect()


def test_replace_table_removes_stale_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path, settings
):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for rows in ([(1, 2019, 1), (2, 2020, 1)], [(3, 2020, 1)], []):
        assert_rows(
            writers.replace_table(
                table(spark, MONTHLY_SCHEMA, rows), tmp_path, MONTH_KEYS
            ),
            rows,
        )


def test_replace_table_can_overwrite_its_own_source(spark, tmp_path):
    stored_df = writers.replace_table(spark.range(3), tmp_path)
    assert_rows(
        writers.replace_table(stored_df.filter("id > 0"), tmp_path), [(1,), (2,)]
    )


def test_task_retries_do_not_duplicate_rows(spark, tmp_path):
    @F.udf("bigint", useArrow=False)
    def fail_first_attempt(number):
        if number % 1000 == 900 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return number

    df = spark.range(0, 3000, numPartitions=3).select(
        fail_first_attempt("id").alias("id"), F.expr("id % 2 AS part")
    )
    for partition_by in ([], ["part"]):
        stored_df = writers.replace_table(df, tmp_path / "table", partition_by)
        assert_rows(stored_df, [(number, number % 2) for number in range(3000)])


def test_replace_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            writers.replace_table(spark.range(1), target)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "name", ["_notes.txt", "part-list.xlsx", "budget=final.txt", "year=2024/readme.txt"]
)
def test_unrelated_files_named_like_table_files_are_preserved(spark, tmp_path, name):
    df = table(spark, MONTHLY_SCHEMA, [(1, 2024, 1)])
    writers.write_parquet(df, tmp_path, MONTH_KEYS)
    (tmp_path / name).write_text("keep me")
    for write in (writers.replace_table, writers.write_parquet):
        with pytest.raises(FileExistsError, match=name):
            write(df, tmp_path, MONTH_KEYS)
    assert (tmp_path / name).read_text() == "keep me"


def test_replace_table_archives_previous_version_and_rolls_back_failed_swap(
    spark, tmp_path, monkeypatch
):
    table_dir = tmp_path / "numbers"
    for count in (1, 2):
        writers.replace_table(spark.range(count), table_dir)
    with failing_call(monkeypatch, filesystem, "rename", 2):
        writers.replace_table(spark.range(3), table_dir)
    (archived_dir,) = (tmp_path / "_numbers.editions").iterdir()
    assert [
        spark.read.parquet(str(path)).count() for path in (archived_dir, table_dir)
    ] == [1, 2]


def test_replace_months_overwrites_deletes_and_adds_only_specified_partitions(
    spark, tmp_path
):
    writers.write_parquet(
        table(spark, MONTHLY_SCHEMA, [(1, 2024, 1), (2, 2024, 2), (3, 2024, 3)]),
        tmp_path,
        MONTH_KEYS,
    )
    january_files = list_data_files(tmp_path / "year=2024/month=1")
    months = [(2024, month) for month in (2, 3, 4, 5)]
    writers.replace_months(
        table(spark, MONTHLY_SCHEMA, [(20, 2024, 2), (40, 2024, 4)]), tmp_path, months
    )
    assert_rows(
        readers.read_table(spark, tmp_path, MONTHLY_SCHEMA),
        [(1, 2024, 1), (20, 2024, 2), (40, 2024, 4)],
    )
    assert list_data_files(tmp_path / "year=2024/month=1") == january_files
    assert not (tmp_path / "year=2024/month=3").exists()
    assert not (tmp_path / "year=2024/month=5").exists()


def test_staged_data_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with scratch.staged(spark.range(5)) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert (
            staged_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and staged_file.exists()
        )
    assert not staged_file.exists()


def test_scratch_scope_deletes_only_directories_created_inside_it(spark):
    unscoped_dir = Path(scratch.create_scratch_folder(spark))
    with scratch.scratch_scope():
        scoped_dir = Path(scratch.create_scratch_folder(spark))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_job_retains_only_scratch_tables_referenced_by_result(spark):
    @scratch.frees_scratch
    def run_job():
        return scratch.materialize(scratch.materialize(spark.range(5)).filter("id > 2"))

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope():
        assert_rows(run_job(), [(3,), (4,)])
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_exports_are_parsed_with_per_file_headers(spark):
    header = '\ufeff"ZIP CODE",COLLISION ID,BOROUGH,BOROUGH\r\n'
    files = [
        download(1, header + '007, 5 ,"A, ""B""",other,surplus\r\n\r\n"",x\r\n'),
        download(2, 'BOROUGH,COLLISION ID\n pad ,6\n"open,7'),
    ]
    parsed_df = exports.read_exports(table(spark, "collision_exports", files))
    assert_rows(
        parsed_df.select("fetch_id", "collision_id", "borough", "zip_code"),
        [
            (1, 5, 'A, "B"', "007"),
            (1, None, None, None),
            (2, 6, " pad ", None),
            (2, None, None, None),
        ],
    )


def test_infers_types_from_first_lines_and_counts_nulls_in_whole_file(spark):
    exports_df = table(
        spark, "collision_exports", [download(1, "a,b,c\n1,1,\n\n 2,.5,\n2.5,x,3\n7")]
    )
    assert_rows(
        exports.infer_column_types(exports_df, deciding_lines=2),
        [(1, 1, "a", "bigint", 1), (1, 2, "b", "double", 2), (1, 3, "c", "string", 3)],
    )


def test_every_export_line_is_loaded_to_silver_or_quarantined(spark, tmp_path):
    def make_line(date="1/2/2024", injured="1"):
        return f"{date},9:00,,007,{injured},,0,0,0,0,0,0,Glare"

    rejected = {
        "malformed_line": make_line() + ",",
        "missing_date": make_line(""),
        "invalid_date": make_line("2/30/2024", "x"),
        "invalid_count": make_line(injured="-1"),
    }
    content = "\n".join(
        [
            ",".join(map(export_header, COLLISION_FIELDS)),
            make_line(),
            "",
            *rejected.values(),
        ]
    )
    exports_df = table(
        spark,
        "collision_exports",
        [download(1, content), download(2, "CRASH DATE\n1/2/2024")],
    )
    for _ in range(2):
        summary_df = load_exports(
            exports_df, tmp_path / "silver", tmp_path / "quarantine"
        )

    quarantined = [
        (1, line_no, *item) for line_no, item in enumerate(rejected.items(), 4)
    ]
    quarantined.append((2, 2, "missing_column", "1/2/2024"))
    assert_rows(spark.read.parquet(str(tmp_path / "quarantine")), quarantined)
    assert_rows(
        spark.read.parquet(str(tmp_path / "silver")).select("date", "borough"),
        [(day("2024-01-02"), "UNKNOWN")],
    )
    assert list_partitions(tmp_path / "silver") == {"year=2024/month=1"}
    assert_rows(
        summary_df,
        [
            (1, "accepted", 1, 2),
            *[
                (fetch_id, reason, 1, line_no)
                for fetch_id, line_no, reason, _ in quarantined
            ],
        ],
    )


def test_response_audit_accepts_only_well_formed_json_arrays_of_objects(spark):
    malformed = [
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        '["{}"]',
        "[{}] x",
        "[{}]]",
        "[{}],[]",
        "[{'a': 1}]",
        "[{},]",
        "",
        None,
    ]
    cases = [
        (None, "[{}]", "no_response", 0, 0),
        (400, "[{}]", "http_error", 0, 0),
        (200, " [ ] ", "empty", 0, 0),
        (
            399,
            '[{"date": "a"}, {"date": "a"}, {"date": null}, {"types": 5}]\n',
            "ok",
            4,
            1,
        ),
        *[(200, body, "bad_json", 0, 0) for body in malformed],
    ]
    responses_df = table(
        spark,
        "holiday_responses",
        [("p", "XA", year, *row[:2]) for year, row in enumerate(cases)],
    )
    audit_df = holiday_feed.audit_responses(responses_df).drop(
        "request_path", "country_code"
    )
    assert_rows(audit_df, [(year, *row[2:]) for year, row in enumerate(cases)])


def test_holiday_year_loads_if_any_response_is_valid(spark, tmp_path, caplog):
    body = json.dumps([holiday("2023-01-01")])
    responses = [(2023, 200, body)] * 2 + [
        (2023, 500, body),
        (2024, 200, None),
        (2024, 404, ""),
        (None, 200, body),
    ]
    rows = [("p", "XA", *response) for response in responses] + [
        ("p", None, 2024, 200, body)
    ]
    write_table(tmp_path / "feed", "holiday_responses", rows)

    def ingest(years):
        source = HolidaySource(str(tmp_path / "feed"), "parquet", "XA", years)
        return holiday_feed.ingest_holidays(spark, source, tmp_path / "bronze")

    bronze_df = ingest([2023, 2024])
    assert caplog.messages == ["No holidays for XA in 2024: http_error"]
    for years in ([], [2024], [2030]):
        with pytest.raises(RuntimeError, match="No holiday records"):
            ingest(years)
    assert_rows(bronze_df.select("date"), [("2023-01-01",)] * 2)


def test_holiday_years_load_or_are_skipped_with_warning(spark, tmp_path, caplog):
    record = holiday(
        "2023-01-01", "Fête", localName="Lanterntide", launchYear=1950, colour="red"
    )
    for year, body in {
        2023: json.dumps([record] * 2, indent=2),
        2024: '[{"date": ',
    }.items():
        (tmp_path / str(year)).mkdir()
        (tmp_path / str(year) / "XA").write_text(body)
    target = tmp_path / "bronze"

    bronze_df = holiday_feed.ingest_holidays(
        spark, HolidaySource(str(tmp_path), "json", "XA", [2023, 2024, 2025]), target
    )
    expected = [
        ("2023-01-01", "Lanterntide", "Fête", None, None, None, None, 1950, ["Public"])
    ] * 2
    assert_rows(bronze_df, expected)
    assert [
        json.loads(line)
        for part_file in target.glob("part-*")
        for line in part_file.read_text().splitlines()
    ] == [record] * 2
    assert caplog.messages == [
        "No holidays for XA in 2024: bad_json",
        "No holidays for XA in 2025: no_response",
    ]

    for years in ([2024], [2025]):
        with pytest.raises(RuntimeError, match="No holiday records"):
            holiday_feed.ingest_holidays(
                spark, HolidaySource(str(tmp_path), "json", "XA", years), target
            )
    assert_rows(bronze_df, expected)
