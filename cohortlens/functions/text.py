"""Column expressions for building and tokenizing patient text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    when,
)


def join_fields(fields: Sequence[Column], default: str = "") -> Column:
    """Join fields with single spaces, treating nulls as empty strings. Return ``default`` if there are no fields."""
    if not fields:
        return lit(default)
    return concat_ws(
        " ", *(coalesce(field.cast("string"), lit("")) for field in fields)
    )


def join_sentences(*parts: Column) -> Column:
    """Join parts with ``". "``, skipping any that are null, empty or only Unicode whitespace."""
    return concat_ws(
        ". ", *(when(part.rlike(r"\P{IsWhite_Space}"), part) for part in parts)
    )


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters and digits. Null text yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)
