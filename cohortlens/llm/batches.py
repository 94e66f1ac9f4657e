"""Helpers for processing text in Python in size-bounded Arrow slices."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18
_BYTES_PER_ROW = 64


def utf8_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def decoded(values: pa.Array) -> list[str]:
    """Decode UTF-8 values to strings, substituting the replacement character for invalid bytes."""
    return [value.decode(errors="replace") for value in values.to_pylist()]


def make_sliced_udf(
    func: Callable[[pa.Array], list], result_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a binary or array column one slice at a time."""

    @arrow_udf(from_arrow_type(result_type))
    def apply_in_slices(values: pa.Array) -> pa.Array:
        results = [
            pa.array(func(values[start:stop]), result_type)
            for start, stop in _slice_bounds(values)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it twice when filtering on its result.
    return apply_in_slices.asNondeterministic()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices of about ``SLICE_BYTES`` of ``column``. An oversized value is never split."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[start:stop] for start, stop in _slice_bounds(batch[column])
            )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``key`` into about ``batch_size`` rows each, keeping equal keys together."""
    pending = []
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            combined = pa.concat_batches([*pending, batch[start : start + batch_size]])
            keys = combined[key].to_numpy()
            last_key_start = int(np.searchsorted(keys, keys[-1]))
            pending = [combined[last_key_start:]]
            if last_key_start:
                yield combined[:last_key_start]
    yield from pending


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, and the offsets of the values within it."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    (_, offset_buf, data_buf), dtype = values.buffers(), (
        np.int64 if pa.types.is_large_binary(values.type) else np.int32
    )
    offsets = np.frombuffer(offset_buf, dtype, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buf, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object with its class definition, so executors do not need the class installed."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def _slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_func(values).fill_null(0).to_numpy() + _BYTES_PER_ROW)
        // SLICE_BYTES
    )
    return pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    )
