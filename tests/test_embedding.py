"""Tests for built-in text encoders, custom encoders, and the pretrained model adapter."""

import itertools
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext

from cohortlens.clinical import EMBEDDING_DIM
from cohortlens.plans import embeddings, notes, records_sql
from cohortlens.providers.encoders import OnnxSentenceEncoder
from tests.support import (
    rows_by_key,
    read_input,
    collect_rows,
    run_sql,
    get_sample_data_dir,
)


def overlap(one: str | None, other: str | None) -> float:
    words = [set(re.findall(r"[^\W_]+", (text or "").lower())) for text in (one, other)]
    return (
        len(words[0] & words[1]) / len(words[0] | words[1])
        if words[0] | words[1]
        else 1.0
    )


def make_texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, text string")


def collect_vectors(embeddings_df) -> np.ndarray:
    return np.array([row.embedding for row in embeddings_df.orderBy("id").collect()])


def test_similar_notes_have_similar_embeddings(spark):
    data_dir = get_sample_data_dir("sf0.01")
    rows = rows_by_key(embeddings.embed_patient_notes(spark, data_dir), "patient_id")
    features = rows_by_key(
        run_sql(data_dir, records_sql.BUILD_PATIENT_FEATURES), "patient_id"
    )
    assert rows.keys() == features.keys()
    assert all(
        row["note"] == features[patient_id]["combined_text"]
        for patient_id, row in rows.items()
    )

    similar_scores, dissimilar_scores = [], []
    for left, right in itertools.combinations(list(rows.values())[:250], 2):
        jaccard = overlap(left["note"], right["note"])
        similarity = np.dot(left["embedding"], right["embedding"])
        if left["note"] == right["note"]:
            assert left["embedding"] == right["embedding"]
        elif not 0.1 <= jaccard < 0.5:
            (similar_scores if jaccard >= 0.5 else dissimilar_scores).append(similarity)
    assert np.mean(similar_scores) >= np.mean(dissimilar_scores) + 0.1


def _encode_protobuf_field(field_number: int, *values: int | str | bytes) -> bytes:
    """Encode each value as a protobuf field, which is enough to build a minimal ONNX model."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_value(value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(map(encode_value, values))


@pytest.fixture
def lookup_model(tmp_path) -> Path:
    """Write a stub ONNX model that one-hot encodes the tokens [UNK], icu and stay, and return its directory."""
    tokenizers = pytest.importorskip("tokenizers")
    pytest.importorskip("onnxruntime")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"[UNK]": 0, "icu": 1, "stay": 2}, "[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    float_type, integer_type = 1, 7
    weights = np.eye(3, EMBEDDING_DIM, dtype=np.float32)
    initializer = (
        _encode_protobuf_field(1, *weights.shape)
        + _encode_protobuf_field(2, float_type)
        + _encode_protobuf_field(8, "table")
        + _encode_protobuf_field(9, weights.tobytes())
    )
    node = (
        _encode_protobuf_field(1, "table", "input_ids")
        + _encode_protobuf_field(2, "tokens")
        + _encode_protobuf_field(4, "Gather")
    )
    graph_input, graph_output = (
        _encode_protobuf_field(1, name)
        + _encode_protobuf_field(
            2, _encode_protobuf_field(1, _encode_protobuf_field(1, elem_type))
        )
        for name, elem_type in (("input_ids", integer_type), ("tokens", float_type))
    )
    graph = (
        _encode_protobuf_field(1, node)
        + _encode_protobuf_field(2, "lookup")
        + _encode_protobuf_field(5, initializer)
        + _encode_protobuf_field(11, graph_input)
        + _encode_protobuf_field(12, graph_output)
    )
    (tmp_path / "model.onnx").write_bytes(
        _encode_protobuf_field(1, 8)
        + _encode_protobuf_field(7, graph)
        + _encode_protobuf_field(8, _encode_protobuf_field(2, 13))
    )
    return tmp_path


def test_pretrained_encoder_pools_all_windows_of_long_text(lookup_model):
    vectors = OnnxSentenceEncoder(str(lookup_model), window=4)(
        ["icu " * 9 + "stay", "stay", ""]
    )
    assert np.allclose(vectors[:, :3], [[0, 0.9, 0.1], [0, 0, 1], [0, 0, 0]])


def test_pretrained_embeddings_include_encoder_name(spark, awkward, lookup_model):
    rows = collect_rows(
        embeddings.pretrained_note_embeddings(
            spark, awkward, model_dir=str(lookup_model)
        )
    )
    assert len(rows) == 40 and {row["encoder"] for row in rows} == {str(lookup_model)}
    assert all(
        (row["embedding"][2] > 0) == ("stay" in row["note"])
        for row in rows
        if row["note"]
    )


def test_learned_embeddings_are_independent_of_parallelism_and_partitioning(
    spark, awkward, configure, monkeypatch
):
    baseline = rows_by_key(
        embeddings.learnt_note_embeddings(spark, awkward), "patient_id"
    )
    configure("spark.sql.shuffle.partitions", 3)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 5)
    assert (
        len(baseline) == 40
        and rows_by_key(embeddings.learnt_note_embeddings(spark, awkward), "patient_id")
        == baseline
    )


def test_text_search_ranks_identical_text_first(spark, awkward):
    hits = rows_by_key(
        notes.text_to_similar_patients(spark, awkward), "note_id", "hit_rank"
    )
    assert len(hits) == 24 * 10
    assert {hit["distance"] for (_, rank), hit in hits.items() if rank == 1} == {0.0}


def test_text_search_hits_have_higher_word_overlap_than_random_pairs(spark):
    data_dir = get_sample_data_dir("sf0.01")
    query_notes = {
        row["note_id"]: row["note"] for row in read_input(data_dir, "new_notes")
    }
    patient_notes = {
        row["patient_id"]: row["note"]
        for row in read_input(data_dir, "patient_embeddings")
    }
    hits = notes.text_to_similar_patients(spark, data_dir).collect()
    mean_hit_overlap = np.mean(
        [
            overlap(query_notes[hit.note_id], patient_notes[hit.patient_id])
            for hit in hits
        ]
    )
    assert mean_hit_overlap >= 1.5 * np.mean(
        list(
            map(overlap, itertools.cycle(query_notes.values()), patient_notes.values())
        )
    )
