"""Checks and measures on embedding columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    concat,
    greatest,
    lit,
    lpad,
    size,
    sqrt,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from cohortlens.clinical import EMBEDDING_DIM


def vector_problem(vector: Column, dim: int = EMBEDDING_DIM) -> Column:
    """Why a vector cannot be searched, or null if it can."""
    # NaN is the largest of all numbers, and a null element makes the search for a value come out unknown.
    all_finite = (array_max(vector) < math.inf) & ~array_contains(
        to_double_vector(vector), -math.inf
    )
    return (
        when(vector.isNull(), "null_vector")
        .when(size(vector) != dim, "wrong_length")
        .when(~all_finite.eqNullSafe(True), "not_finite")
        .when((array_max(vector) == 0) & (array_min(vector) == 0), "zero_vector")
    )


def is_valid_vector(vector: Column, dim: int = EMBEDDING_DIM) -> Column:
    """Whether a vector has ``dim`` finite elements that are not all zero; never null."""
    return vector_problem(vector, dim).isNull()


def to_double_vector(vector: Column) -> Column:
    """The vector with every element widened exactly to double."""
    return vector.cast("array<double>")


def fingerprint(vector: Column) -> Column:
    """A 128-bit hash, so that equal vectors can be grouped and joined by a short key."""
    halves = (lpad(F.hex(xxhash64(lit(half), vector)), 16, "0") for half in range(2))
    return unhex(concat(*halves))


def euclidean_distance(left: Column, right: Column) -> Column:
    """Straight-line distance between two vectors of equal length."""
    return l2_norm(
        zip_with(to_double_vector(left), to_double_vector(right), lambda a, b: a - b)
    )


def cosine_distance(left: Column, right: Column) -> Column:
    """One minus the cosine similarity of two vectors in the same row; null if one is all zero."""
    left = max_abs_scale(left)
    right = max_abs_scale(right)
    dot = aggregate(
        zip_with(left, right, lambda a, b: a * b),
        lit(0.0),
        lambda total, product: total + product,
    )
    return 1 - try_divide(dot, l2_norm(left) * l2_norm(right))


def l2_norm(vector: Column) -> Column:
    """A vector's Euclidean length."""
    return sqrt(
        aggregate(
            to_double_vector(vector),
            lit(0.0),
            lambda total, element: total + element * element,
        )
    )


def max_abs_scale(vector: Column) -> Column:
    """The vector divided by its largest magnitude, so that squares neither overflow nor vanish."""
    largest = greatest(array_max(vector), -array_min(vector))
    return zip_with(
        to_double_vector(vector), array_repeat(largest, size(vector)), try_divide
    )
