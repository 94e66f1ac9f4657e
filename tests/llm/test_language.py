"""Tests for language identification on held-out documents."""

import zlib

import numpy as np
import pytest

from cohortlens.llm.language import (
    MAX_LANGUAGES,
    identify_language,
    hash_subwords,
    train_language_model,
)
from cohortlens.llm.queries import language_predictions
from cohortlens.llm.words import Alphabet
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    add_conflicting_columns,
)
from tests.support import rows_by_key, read_input, collect_rows, get_sample_data_dir

SCHEMA = "text string, lang string"

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"xa": "abcdefgh", "xb": "cdefghij", "xc": "абвгдежз"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (random_text(seed, 30, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(150)
    ]
    return spark.createDataFrame(
        [*rows, (None, "xd"), ("123", "xd"), ("klmn", None)], SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_language_predictions_job_is_accurate_on_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_input(get_sample_data_dir("sf0.01"), "documents")
    }
    result = rows_by_key(
        language_predictions(spark, get_sample_data_dir("sf0.01")), "doc_id"
    )
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        result.keys() == true_labels.keys()
        and {doc_id for doc_id in true_labels if result[doc_id]["held_out"]}
        == held_out_ids
    )
    assert (
        np.mean(
            [
                result[doc_id]["lang_pred"] == true_labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        >= 0.98
    )
    assert np.mean([row["rejected"] for row in result.values()]) <= 0.01


def test_scores_are_calibrated_on_short_texts(spark, model):
    cases = [
        (random_text(1_000 + seed, 1, ALPHABETS[lang]), lang)
        for seed in range(500)
        for lang in ("xa", "xb")
    ]
    rows = collect_rows(identify_language(spark.createDataFrame(cases, SCHEMA), model))
    is_correct = np.array([row["lang_pred"] == row["lang"] for row in rows])
    is_rejected = np.array([row["rejected"] for row in rows])
    assert abs(np.mean([row["score"] for row in rows]) - is_correct.mean()) < 0.06
    assert is_correct[is_rejected].mean() < 0.8 < is_correct[~is_rejected].mean()


def test_handles_edge_case_texts_and_unseen_languages(spark, model):
    texts = [
        None,
        "",
        "12 + 3!",
        random_text(0, 40, "αβγδεζηθ"),
        random_text(0, 150_000, ALPHABETS["xc"]).upper(),
        "é\u0301",
    ]
    docs_df = add_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "'old' AS score"
    )
    result = rows_by_key(identify_language(docs_df, model), "doc_id")
    assert {
        (
            result[doc_id]["lang_pred"],
            result[doc_id]["score"],
            result[doc_id]["rejected"],
        )
        for doc_id in range(3)
    } == {("und", 0.0, True)}
    assert (
        result[3]["rejected"]
        and {result[3]["lang_pred"], result[5]["lang_pred"]} <= ALPHABETS.keys()
    )
    assert (result[4]["lang_pred"], result[4]["rejected"]) == ("xc", False)
    assert_conflicting_columns_preserved(result[0])
    assert identify_language(docs_df.limit(0), model).isEmpty()


def test_subword_hashes_are_independent_of_block_size(monkeypatch):
    text = "One, a wörd;  unbrokenrun x"
    expected = np.concatenate(list(hash_subwords(text, Alphabet("LM"))))
    monkeypatch.setattr("cohortlens.llm.language._BLOCK", 3)
    assert np.array_equal(
        np.concatenate(list(hash_subwords(text, Alphabet("LM")))), expected
    )
    assert len(expected) == 4 * sum(map(str.isalpha, text))


def test_training_is_invariant_to_partitioning_and_duplicate_rows(labelled):
    baseline_model = train_language_model(labelled, examples_per_language=20)
    duplicated_model = train_language_model(
        labelled.union(labelled).repartition(5), examples_per_language=20
    )
    assert baseline_model.languages == tuple(ALPHABETS) and np.array_equal(
        baseline_model.embeddings, duplicated_model.embeddings
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], "und"), ([("abc", None)], "und"), ([("abc", "xa")], "xa")],
)
def test_training_handles_empty_or_minimal_input(spark, rows, expected):
    model = train_language_model(spark.createDataFrame(rows, SCHEMA))
    assert (
        identify_language(documents(spark, ["abc"]), model).first()["lang_pred"]
        == expected
    )


def test_training_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="different labels"):
        train_language_model(
            spark.createDataFrame(
                [("abc", str(n)) for n in range(MAX_LANGUAGES + 1)], SCHEMA
            )
        )
