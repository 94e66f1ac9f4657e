"""Shared test helpers for building input directories, running DuckDB queries and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cohortlens.clinical import EMBEDDING_DIM
from cohortlens.sources.schemas import SCHEMAS

# Results are rounded to nine decimals, and two engines may round a value on the boundary differently.
TOLERANCE = 1.5e-9

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def make_input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given input tables to a directory as Parquet files and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_input_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_input(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def vector(*leading_values: float | None) -> list[float | None]:
    """Return the given values zero-padded to EMBEDDING_DIM."""
    return [*leading_values, *[0.0] * (EMBEDDING_DIM - len(leading_values))]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each input table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a DataFrame or Arrow table as a list of dictionaries."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def rows_by_key(result: DataFrame | pa.Table, *key_columns: str) -> dict:
    """Index the rows by the given key columns, asserting that the key is unique."""
    rows = collect_rows(result)
    indexed_rows = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[column] for column in key_columns)
        ): row
        for row in rows
    }
    assert len(indexed_rows) == len(rows), f"{key_columns} is not unique"
    return indexed_rows


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns and rows, ignoring row order."""
    tables = [
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names, [
        table.column_names for table in tables
    ]
    assert tables[0].num_rows == tables[1].num_rows, [
        table.num_rows for table in tables
    ]
    for actual_row, expected_row in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in tables)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by brute force as the fraction of correctly ranked positive-negative pairs."""
    labels = np.array(labels, dtype=bool)
    scores = np.array(scores)
    return float(
        np.mean(np.sign(scores[labels][:, None] - scores[~labels][None, :]) + 1) / 2
    )


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value:.7g}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=TOLERANCE)
    if isinstance(got, list) and isinstance(wanted, list):
        return got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        )
    return type(got) is type(wanted) and got == wanted
