"""Test the built-in corpus queries against reference SQL and on empty tables, and test each pipeline stage."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from kerbline.llm import queries
from kerbline.queries.catalog import load_cross_check_sql
from kerbline.sources.scratch import materialize
from tests.builders import write_table
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    texts_by_id,
)

SQL_FOLDER = Path(queries.__file__).with_name("sql")


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.repeated_lines, queries.document_quality]
)
def test_query_matches_reference_sql_on_sample_tables(spark, sample_root, query):
    data_dir = sample_root / "sf0.001"
    assert_matches_sql(
        query(spark, str(data_dir)),
        load_cross_check_sql(query.__name__, SQL_FOLDER),
        data_dir,
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.repeated_passages,
        queries.repeated_lines,
        queries.document_languages,
        queries.document_quality,
        queries.url_verdicts,
        queries.packed_sequences,
        queries.document_shards,
        queries.source_mixture,
        queries.near_copies,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    write_table(tmp_path / "pages.parquet", "page_id long, url string", [])
    write_table(tmp_path / "labels.parquet", "doc_id long, quality int, toxic int", [])
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.exact_dedup, {9001}),
        (corpus_pipeline.near_dedup, {9002, 9003}),
        (corpus_pipeline.packing, ()),
    ],
)
def test_downstream_stages_handle_edge_case_rows_in_isolation(spark, stage, dropped):
    output_rows = (
        stage(spark, make_documents(spark, EDGE_CASE_ROWS), "")
        .select("doc_id")
        .collect()
    )
    assert {row.doc_id for row in output_rows} == set(
        texts_by_id(EDGE_CASE_ROWS)
    ).difference(dropped)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean_rows = [
        (doc_id, random_text(rng, 60), "en", f"site{doc_id % 3 // 2}")
        for doc_id in range(200)
    ]
    essay = random_text(rng, 4000)
    injected_rows = [
        (300, clean_rows[0][1].upper()),
        (301, essay),
        (302, f"{essay} again"),
        (303, "404 ??"),
    ]
    docs, ids_by_stage = (
        make_documents(spark, [*clean_rows, *injected_rows, *EDGE_CASE_ROWS]),
        [],
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        ids_by_stage.append({row.doc_id for row in docs.select("doc_id").collect()})

    lang_filtered, exact_deduped, near_deduped, mixed, packed = ids_by_stage
    assert lang_filtered >= {*range(200), 300, 301, 302, 9004} and not lang_filtered & {
        303,
        9001,
        9002,
        9003,
    }
    assert lang_filtered - exact_deduped - {None} == {
        0
    } and exact_deduped - near_deduped == {302}
    assert packed == mixed < near_deduped and len(mixed) > 50
