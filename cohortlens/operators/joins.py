"""Size- and skew-aware joins that use row counts to broadcast small inputs and salt hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cohortlens.settings import BROADCAST_ROWS, ROWS_PER_TASK, VECTORS_PER_TASK
from cohortlens.storage.workspace import materialize

# Caps the size of the broadcast hot-key table. Any key past the cap accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


class SaltedDataFrame:
    """The large side of a skewed join, with each hot key salted into buckets sized for one task.

    Key counts are computed once, on construction, so ``rows`` should be a table or a checkpoint. The salt is a hash
    of the row's values and input partition id. This spreads even duplicate rows and is deterministic on task retry.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._hot = _find_hot_keys(rows, self._keys)
        self._rows = rows
        if self._hot is not None:
            bucket = pmod(xxhash64(spark_partition_id(), *rows.columns), col("_parts"))
            salt = when(col("_parts") > 1, bucket).otherwise(0)
            self._rows = self._with_parts(rows).withColumn("_salt", salt).drop("_parts")

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner- or left-join with ``lookup``, replicating its rows across every salt bucket of a hot key."""
        if self._hot is None:
            return self._rows.join(lookup, self._keys, how)
        salts = explode(sequence(lit(0), col("_parts") - 1))
        replicated_lookup = (
            self._with_parts(lookup).withColumn("_salt", salts).drop("_parts")
        )
        return self._rows.join(replicated_lookup, [*self._keys, "_salt"], how).drop(
            "_salt"
        )

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        return rows.join(broadcast(self._hot), self._keys, "left").fillna({"_parts": 1})


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a one-off salted join of ``rows`` with ``lookup``; see ``SaltedDataFrame``."""
    return SaltedDataFrame(rows, keys).join(lookup, how)


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with a narrow ``lookup``, using a broadcast join if it is small enough, else a salted join."""
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def left_join_large_table(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``rows`` with a much larger ``table``, avoiding a full shuffle of it if ``rows`` can be broadcast."""
    rows, keys = materialize(rows), list(keys)
    if fits_broadcast(rows):
        return rows.join(
            table.join(broadcast(rows.select(*keys)), keys, "left_semi"), keys, "left"
        )
    return salted_join(rows, table, keys, "left")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the row count of ``df`` is within the broadcast threshold. Assumes narrow rows."""
    return df.count() <= BROADCAST_ROWS.of(df.sparkSession)


def repartition_vectors(rows: DataFrame, key: str, estimated_rows: int) -> DataFrame:
    """Repartition rows containing vectors by ``key`` before a join or sort, unless they fit in one task.

    Spark sizes tasks by compressed bytes, but sparse vectors are many times larger in memory.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(estimated_rows / VECTORS_PER_TASK.of(spark))
    return (
        rows.repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism), key
        )
        if num_partitions > 1
        else rows
    )


def with_scalar_aggregates(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row using a scalar subquery."""
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task and their salt bucket counts, or None if there are none."""
    spark = rows.sparkSession
    rows_per_task = ROWS_PER_TASK.of(spark)
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    hot_keys = (
        key_counts.filter(col("_rows") > rows_per_task)
        .orderBy(desc("_rows"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    bucket_counts = [
        (*key, math.ceil(row_count / rows_per_task)) for *key, row_count in hot_keys
    ]
    return spark.createDataFrame(
        bucket_counts, key_counts.withColumnRenamed("_rows", "_parts").schema
    )
