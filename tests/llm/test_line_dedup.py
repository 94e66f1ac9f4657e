"""Tests for per-host line deduplication."""

import pytest

from cohortlens.llm.line_dedup import drop_boilerplate_lines
from cohortlens.llm.lookups import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from cohortlens.llm.queries import boilerplate_free_documents
from cohortlens.llm.queries_sql import BOILERPLATE_FREE_DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    rows_by_key,
    get_physical_plan,
    collect_rows,
    run_sql,
    get_sample_data_dir,
)

SCHEMA = "doc_id long, source string, text string"


def pages(spark, rows):
    return spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_matches_reference_sql_with_and_without_broadcast(spark, configure, shuffled):
    if shuffled:
        configure(MAX_BROADCAST_BYTES, 0)
        configure(MAX_GROUP_ROWS, 7)
    cleaned_df = boilerplate_free_documents(spark, get_sample_data_dir("sf0.01"))
    assert_same_rows(
        cleaned_df, run_sql(get_sample_data_dir("sf0.01"), BOILERPLATE_FREE_DOCUMENTS)
    )
    assert not any(
        node in get_physical_plan(cleaned_df) for node in ("Python", "Arrow", "Pandas")
    )


def test_drops_lines_by_per_host_document_frequency(spark):
    rows = [
        (
            "a",
            f" menu\r\nstory {n}\n\n"
            + ("half" if n < 3 else "twice\ntwice" if n < 5 else ""),
        )
        for n in range(6)
    ]
    rows += [
        ("b", "menu\nother"),
        ("b", "menu\nmore"),
        (None, "foot\n1"),
        ("", "foot\n2"),
        (None, "foot"),
    ]
    result = rows_by_key(
        drop_boilerplate_lines(pages(spark, rows), ratio=0.5), "doc_id"
    )
    assert [result[doc_id]["text"] for doc_id in (0, 3, 6, 8, 10)] == [
        "story 0\n\nhalf",
        "story 3\n\ntwice\ntwice",
        "menu\nother",
        "1",
        "",
    ]
    assert (result[0]["n_lines"], result[0]["n_dropped"]) == (4, 1)


def test_preserves_edge_case_texts_and_extra_columns(spark):
    docs_df = add_conflicting_columns(
        pages(spark, [("a", text) for text in EDGE_CASE_TEXTS])
    ).selectExpr("*", "'old' AS N_LINES")
    result = rows_by_key(drop_boilerplate_lines(docs_df), "doc_id")
    assert [row["text"] for _, row in sorted(result.items())] == EDGE_CASE_TEXTS
    assert (result[0]["n_lines"], result[1]["n_lines"]) == (
        0,
        1,
    ) and "N_LINES" not in result[0]
    assert_conflicting_columns_preserved(result[0])
    assert drop_boilerplate_lines(docs_df.limit(0)).isEmpty()


def test_duplicate_rows_with_long_text_count_as_separate_pages(spark):
    text = "\n".join(f"line {line_number}" for line_number in range(100_000))
    result = collect_rows(
        drop_boilerplate_lines(spark.createDataFrame([(None, "a", text)] * 3, SCHEMA))
    )
    assert [(row["text"], row["n_dropped"]) for row in result] == [("", 100_000)] * 3
