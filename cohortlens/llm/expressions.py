"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    floor,
    get,
    lit,
    log2,
    lower,
    lpad,
    sequence,
    size,
    struct,
    transform,
    when,
)

# Struct column that holds the caller's columns so they cannot collide with an operator's intermediate columns.
ROW_COLUMN = "row"


def pack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns of ``df`` into the ``row`` struct and add ``extra_cols`` alongside it."""
    return df.select(
        struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in extra_cols.items())
    )


def unpack_row(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Restore the columns packed by ``pack_row`` and add ``results``, replacing columns of the same name."""
    new_cols = {name.lower(): result.alias(name) for name, result in results.items()}
    row_cols = [
        new_cols.pop(name.lower(), col(ROW_COLUMN)[name].alias(name))
        for name in df.schema[ROW_COLUMN].dataType.names
    ]
    return df.select(*row_cols, *new_cols.values())


def row_key(doc_id: Column, text: Column) -> Column:
    """Build a non-null join key that sorts by id, nulls last, and distinguishes different texts with the same id."""
    return struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("id"),
        F.hash(text).alias("version"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body uses it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def binary_search_floor(sorted_array: Column, value: Column) -> Column:
    """Binary-search an ascending array for the 0-based index of the last element <= ``value``, or -1 if none exists."""
    highest_bit = floor(log2(size(sorted_array) + 1)).cast("int")

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    return aggregate(sequence(highest_bit, lit(0)), lit(-1), advance)


def to_hex64(value: Column | str) -> Column:
    """Format the bits of a 64-bit integer as 16 lowercase hex digits."""
    return lpad(lower(F.hex(value)), 16, "0")
