"""Check each query against its reference SQL on sample, edge-case and empty tables."""

import pytest

from kerbline.queries import steps
from kerbline.queries.catalog import all_queries, load_cross_check_sql
from kerbline.schemas import RAW_TABLES
from tests.awkward_tables import write_edge_case_tables
from tests.builders import JOB_FAILURE, write_table
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if load_cross_check_sql(name)]
END_TO_END_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ != steps.__name__
]

QUERIES_FAILING_ON_INVALID_VALUES = [
    "full_refresh",
    "rebuild_from_bronze",
    "silver_collisions",
    "silver_collisions_configured",
    "silver_holidays",
    "silver_weather",
    "cast_strict",
]
QUERIES_FAILING_ON_EMPTY_INPUT = [
    "full_refresh",
    "rebuild_from_bronze",
    "ingest_holiday_years",
    "validate_bronze",
    "null_audit",
]


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in RAW_TABLES:
        write_table(data_dir / f"{name}.parquet", name, [])
    return data_dir


def check_query(spark, name, data_dir):
    result_df = QUERIES[name](spark, str(data_dir))
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, load_cross_check_sql(name), data_dir)
    else:
        result_df.collect()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, sample_root, name):
    check_query(spark, name, sample_root / "sf0.001")


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_FAILING_ON_INVALID_VALUES]
)
def test_query_handles_edge_case_tables(spark, awkward_dir, name):
    check_query(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_FAILING_ON_INVALID_VALUES)
def test_strict_jobs_raise_on_invalid_values(spark, awkward_dir, name):
    with pytest.raises(JOB_FAILURE, match="Invalid value"):
        QUERIES[name](spark, str(awkward_dir)).collect()


@pytest.mark.parametrize(
    "name",
    [name for name in END_TO_END_QUERIES if name not in QUERIES_FAILING_ON_EMPTY_INPUT],
)
def test_query_handles_empty_tables(spark, empty_dir, name):
    check_query(spark, name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_FAILING_ON_EMPTY_INPUT)
def test_jobs_with_input_validation_raise_on_empty_tables(spark, empty_dir, name):
    with pytest.raises(
        (ValueError, RuntimeError), match="has no rows|No holiday records"
    ):
        QUERIES[name](spark, str(empty_dir))
