"""Test that malformed CSV exports never cause silent row loss. The malformed files are synthetic."""

import pytest

from kerbline.config import CollisionLayout
from kerbline.plans.layers import build_silver_collisions
from kerbline.sources.readers import read_csv_text
from tests.comparison import assert_rows

HEADER = 'CRASH DATE,"BOROUGH","NOTE, IF ANY"'
LAYOUT = CollisionLayout({"CRASH DATE": "crash_date", "BOROUGH": "borough"}, metrics=[])
MALFORMED_LINES = {
    '1/1/2024,X,"Driver Inatt': "broken_quoting",
    '1/1/2024,"X"Y,': "broken_quoting",
    "1/1/2024,X,a,b": "wrong_cell_count",
    '1/1/2024,"X,"': "wrong_cell_count",
}


def make_valid_lines(note=""):
    return [f"1/1/2024,B{i},{note}" for i in range(1000)]


def test_quote_in_unquoted_cell_is_literal_and_file_stays_splittable(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", "5000")
    (tmp_path / "export.csv").write_text(
        "\n".join([HEADER, *make_valid_lines('12" pothole')])
    )
    df = read_csv_text(spark, tmp_path / "export.csv")
    assert_rows(df.groupBy("NOTE, IF ANY").count(), [('12" pothole', 1000)])
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1
