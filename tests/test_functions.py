"""Tests for column expressions, checked against hand-computed values or plain Python."""

import csv
import io
import math
import random

import pytest
from pyspark.sql.functions import col

from cohortlens.functions import csv_fields, draws, labels, numbers, text, vectors
from cohortlens.functions.prompts import ICU_PROMPT, RISK_PROMPT
from tests.awkward_tables import (
    INVALID_VECTORS,
    INVALID_NUMBER_STRINGS,
    VALID_NUMBER_STRINGS,
    EDGE_CASE_TEXTS,
)
from tests.support import vector


def evaluate(spark, column_fn, rows, *col_types: str) -> list:
    """Apply ``column_fn`` to ``rows``, whose columns have the given Spark SQL types, and collect the results."""
    col_names = [f"value_{index}" for index in range(len(col_types))]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in zip(col_names, col_types))
    df = spark.createDataFrame(
        rows if len(col_types) > 1 else [(value,) for value in rows], schema
    )
    return [row[0] for row in df.select(column_fn(*map(col, col_names))).collect()]


def test_finite_decimal_parses_only_valid_number_strings(spark):
    parsed = evaluate(
        spark,
        numbers.finite_decimal,
        [*VALID_NUMBER_STRINGS, *INVALID_NUMBER_STRINGS, None, "1" * 50_000 + "x"],
        "string",
    )
    assert parsed == [
        *map(float, VALID_NUMBER_STRINGS),
        *[None] * (len(INVALID_NUMBER_STRINGS) + 2),
    ]


def test_finite_decimal_nulls_only_nan_and_infinity_for_numeric_input(spark):
    values = [0.1 + 0.2, 1e-300, math.nan, math.inf]
    assert evaluate(spark, numbers.finite_decimal, values, "double") == [
        0.1 + 0.2,
        1e-300,
        None,
        None,
    ]


def test_quantize_preserves_order_at_all_magnitudes(spark):
    rng = random.Random(1)
    boundaries = [2.0**power for power in (-1074, -1022, -1, 0, 1, 900, 1023)]
    near_boundaries = [
        math.nextafter(boundary, direction)
        for boundary in boundaries
        for direction in (0, math.inf)
    ]
    random_values = [rng.random() * 10.0 ** rng.randint(-310, 308) for _ in range(2000)]
    dense_values = [1 + step * 2.0**-17 for step in range(-200, 200)]
    values = sorted(
        {
            sign * value
            for value in [*boundaries, *near_boundaries, *random_values, *dense_values]
            for sign in (1, -1)
        }
    )

    quantized = evaluate(
        spark, lambda value: numbers.quantize(value, 16), values, "double"
    )
    assert quantized == sorted(quantized)
    assert len(set(quantized)) < len(values)
    assert all(
        abs(actual - value) <= abs(value) * 2**-16
        for actual, value in zip(quantized, values)
        if abs(value) < 1e290
    )


def test_stable_mean_is_order_independent(spark):
    means = evaluate(
        spark,
        numbers.stable_mean,
        [[0.1, 1e16, -1e16], [1e16, -1e16, 0.1], []],
        "array<double>",
    )
    assert means[0] == means[1]
    assert means[2] is None


def test_join_fields_keeps_separator_for_null_fields(spark):
    joined = evaluate(
        spark,
        lambda *fields: text.join_fields(fields),
        [("a", None, "c")],
        *["string"] * 3,
    )
    assert joined == ["a  c"]


def test_join_sentences_skips_blanks_without_trimming(spark):
    sentence_pairs = [(" a ", "b"), (None, "b"), ("\t 　", "b"), ("", None), ("​", "b")]
    assert evaluate(spark, text.join_sentences, sentence_pairs, "string", "string") == [
        " a . b",
        "b",
        "b",
        "",
        "​. b",
    ]


def test_icu_stay_is_case_insensitive_for_ascii_only(spark):
    cases = {
        ("INPATIENT", "Difficulty"): 1,
        ("inpatient", "to the\nIcu"): 1,
        ("inpatient ", "ICU"): 0,
        ("inpatient\n", "ICU"): 0,
        ("ınpatient", "ICU"): 0,
        ("inpatient", "ＩＣＵ"): 0,
        ("emergency", "ICU"): 0,
        (None, "ICU"): 0,
        ("inpatient", None): 0,
    }
    assert evaluate(spark, labels.icu_stay, list(cases), "string", "string") == list(
        cases.values()
    )


def test_predicts_icu_returns_null_for_nan(spark):
    scores = [0.5, 0.4999, 7.0, math.nan, None]
    assert evaluate(spark, labels.predicts_icu, scores, "double") == [
        True,
        False,
        True,
        None,
        None,
    ]


def test_vector_problem_returns_one_error_code_per_invalid_vector(spark):
    error_codes = evaluate(
        spark,
        vectors.vector_problem,
        [*INVALID_VECTORS, vector(0.0, -1e-40)],
        "array<float>",
    )
    assert error_codes == [
        "null_vector",
        *["wrong_length"] * 2,
        "zero_vector",
        *["not_finite"] * 3,
        None,
    ]


def test_cosine_and_euclidean_distance(spark):
    pairs = [
        ([3.0, 0.0], [0.0, 4.0]),
        ([1.0, 0.0], [-2.0, 0.0]),
        ([0.0, 0.0], [1.0, 0.0]),
    ]
    col_types = ["array<float>"] * 2
    assert evaluate(spark, vectors.cosine_distance, pairs, *col_types) == [
        1.0,
        2.0,
        None,
    ]
    assert evaluate(spark, vectors.euclidean_distance, pairs, *col_types) == [
        5.0,
        3.0,
        1.0,
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(2)
    texts = [value for value in EDGE_CASE_TEXTS if value is not None]
    records = [rng.choices(texts, k=rng.randint(1, 6)) for _ in range(300)] + [
        ['a,"b"' * 20_000, "x"]
    ]
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))

    assert evaluate(spark, csv_fields.split_fields, lines, "string") == records
    assert not any(evaluate(spark, csv_fields.has_unclosed_quote, lines, "string"))
    assert all(
        evaluate(
            spark,
            csv_fields.has_unclosed_quote,
            [line + ',"cut' for line in lines],
            "string",
        )
    )


def test_train_test_split_holds_out_20_percent_regardless_of_id_order(spark):
    ids = [f"{i:06}" for i in range(4000)]
    test_mask = evaluate(spark, draws.in_test_set, ids, "string")
    for subset in (test_mask, test_mask[:2000], test_mask[2000:]):
        assert abs(sum(subset) - len(subset) / 5) <= 1 + 1.6 * math.sqrt(len(subset))
    assert evaluate(spark, draws.in_test_set, ids[::-1], "string") == test_mask[::-1]
    assert (
        evaluate(spark, lambda key: draws.in_test_set(key, seed=43), ids, "string")
        != test_mask
    )


def test_responses_with_invalid_type_or_range_parse_to_null(spark):
    responses = ["True", "false.", "1", "0.25", "1.5", "NaN", "maybe", None]
    assert evaluate(spark, ICU_PROMPT.answer, responses, "string") == [
        True,
        False,
        *[None] * 6,
    ]
    assert evaluate(spark, RISK_PROMPT.answer, responses, "string") == [
        None,
        None,
        1.0,
        0.25,
        *[None] * 4,
    ]
