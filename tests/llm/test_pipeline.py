"""Tests for the corpus pipeline, using a synthetic corpus with one case per stage."""

import numpy as np
import pytest

import corpus_pipeline
from cohortlens.llm.bpe import TextDecoder
from cohortlens.llm.queries import read_vocabulary
from cohortlens.storage.tables import StoredTable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    random_text,
    add_conflicting_columns,
)
from tests.support import rows_by_key, collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = random_text(900, 25)
BANNER = random_text(901, 6)
CLEAN_TEXTS = {
    doc_id: random_text(doc_id, 60, "abcdefghijklmnop" if doc_id % 2 else "qrstuvwxyz")
    for doc_id in range(40)
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: f"{BANNER}\n{text}" if doc_id < 10 else text
        for doc_id, text in CLEAN_TEXTS.items()
    }
    rows = [
        (doc_id, text, "xa" if doc_id % 2 else "xb", "site", len(text))
        for doc_id, text in texts.items()
    ]
    rows += [rows[20], (50, None, None, None, None), (51, "1234 5678", "xa", "site", 9)]
    rows += [
        (52, random_text(52, 60, "αβγδεζηθ"), None, "site", 0),
        (53, CLEAN_TEXTS[1], None, None, 0),
    ]
    rows += [(54, f"{random_text(54, 200)} {ITEM}", "xa", "site", 0)]
    add_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_resumed_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, corpus, scratch, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyError, match="TOKENIZER_DIR"):
        patch.delenv("TOKENIZER_DIR")
        corpus_pipeline.run(spark, corpus, scratch.path)
    result = rows_by_key(corpus_pipeline.run(spark, corpus, scratch.path), "doc_id")
    decoder = TextDecoder(read_vocabulary(spark))
    assert {
        doc_id: decoder.decode(np.frombuffer(row["token_ids"], "<u4"))
        for doc_id, row in result.items()
    } == CLEAN_TEXTS
    assert all(
        row["decodes_back"] and row["n_chars"] == len(CLEAN_TEXTS[doc_id])
        for doc_id, row in result.items()
    )
    assert_conflicting_columns_preserved(result[0])

    stage_dfs = [
        StoredTable(scratch / name).read() for name, _ in corpus_pipeline.STAGES
    ]
    assert [len((scratch / name).names()) for name, _ in corpus_pipeline.STAGES] == [
        1
    ] * 5
    assert [df.count() for df in stage_dfs] == [43, 43, 41, 40, 40]
    assert all(
        df.dtypes == spark.read.parquet(f"{corpus}/documents.parquet").dtypes
        for df in stage_dfs[:-1]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 50_000, "abc")]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(
            [(None, text, "xa", None, None) for text in texts] * 2, SCHEMA
        )
    )
    expected_count = {"language_id": 8, "simhash_dedup": 7}.get(name, 2 * len(texts))
    result = collect_rows(stage(spark, docs_df, corpus))
    assert len(result) == expected_count
    assert_conflicting_columns_preserved(result[0])
    assert stage(spark, docs_df.limit(0), corpus).isEmpty()
