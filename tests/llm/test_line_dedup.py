"""Test winnowing-based line deduplication against a brute-force lookup of every run of lines."""

import random

import pytest

from kerbline.llm import queries
from kerbline.llm.line_dedup import remove_repeated_lines, winnow
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents, texts_by_id


def reference_line_dedup(rows, min_run):
    seen = set()
    for doc_id, text in texts_by_id(rows).items():
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\v\f\r")
        ]
        for start in range(len(non_blank_indices) - min_run + 1):
            run_indices = non_blank_indices[start : start + min_run]
            run = tuple(lines[i] for i in run_indices)
            removed.update(run_indices if run in seen else ())
            seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, len(removed), sorted(removed), text and deduped_text


def make_rows_with_duplicate_lines():
    rng = random.Random(9)
    lines = ["menu", "Menu", "home", "about", "news", "shop\r", "", " "]
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in range(120)
    ]


def test_removes_duplicate_runs_with_edge_case_rows(spark):
    rows = [
        *make_rows_with_duplicate_lines(),
        *EDGE_CASE_ROWS,
        (9999, f"new\n{LONG_TEXT}\nlast"),
        (500, "la\n" * 9),
    ]
    assert_rows(
        remove_repeated_lines(make_documents(spark, rows)),
        reference_line_dedup(rows, 3),
    )


@pytest.mark.parametrize("min_run", [1, 4])
def test_custom_min_run_with_salted_fingerprints(as_if_large, min_run):
    rows = make_rows_with_duplicate_lines()
    assert_rows(
        remove_repeated_lines(make_documents(as_if_large, rows), min_run),
        reference_line_dedup(rows, min_run),
    )


def test_removes_one_and_two_line_duplicates_unless_short_and_infrequent(
    as_if_large, tmp_path
):
    # The licence notice and all other lines are synthetic test data.
    notice = "Free to share under the Example Licence."
    rows = [
        (1, f"{notice}\nYes.\nTop\nBack to home\nWrite to us"),
        (2, notice),
        (3, f"Top\nown\nYes.\n\n{notice}"),
        (4, "Back to home\n\nWrite to us"),
        (5, "other\nTop"),
    ]
    make_documents(as_if_large, rows).write.parquet(str(tmp_path / "documents.parquet"))
    deduped_rows = [
        (2, 1, [0], ""),
        (3, 2, [0, 4], "own\nYes.\n"),
        (4, 2, [0, 2], ""),
        (5, 1, [1], "other"),
    ]
    assert_rows(
        queries.repeated_lines(as_if_large, str(tmp_path)),
        [(1, 0, [], rows[0][1]), *deduped_rows],
    )


def test_winnowing_selects_each_window_minimum_once(spark):
    hashes_df = table(
        spark, "doc_id long, hashes array<long>", [(1, [7, 2, 9, 4, 4, 8]), (2, [1, 2])]
    )
    assert_rows(
        winnow(hashes_df, 3), [(1, 1, 2, [7], [9, 4]), (1, 3, 4, [9, 2], [4, 8])]
    )


def test_removes_very_long_duplicate_run_in_full(spark):
    long_text = "\n".join(map(str, range(400_000)))
    deduped_df = remove_repeated_lines(
        make_documents(spark, [(1, long_text), (2, f"head\n{long_text}\ntail")])
    )
    sizes_df = deduped_df.selectExpr("doc_id", "n_removed_lines", "length(text)")
    assert_rows(sizes_df, [(1, 0, len(long_text)), (2, 400_000, len("head\ntail"))])
