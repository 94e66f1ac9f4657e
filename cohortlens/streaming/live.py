"""Idempotent sinks that connect a stream to its target table, so a micro-batch can be replayed safely."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortlens.operators import merging
from cohortlens.session import is_local
from cohortlens.storage.filesystem import Location
from cohortlens.storage.tables import StoredTable

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class LiveTable:
    """A configured stream writer and a ``read`` function for its target table."""

    writer: DataStreamWriter
    location: Location
    read: Callable[[], DataFrame]
    create_if_missing: Callable[[], None] = lambda: None

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime="1 minute"``.

        The checkpoint is stored in the table's folder, because batch IDs are only meaningful for that table.
        """
        writer = self.writer.option(
            "checkpointLocation", (self.location / "checkpoint").path
        ).trigger(**trigger)
        with _tuned_state_partitions(self.location.spark):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the stream, and return the table."""
        self.start(availableNow=True).awaitTermination()
        self.create_if_missing()
        return self.read()


def from_appends(rows: DataFrame, location: Location) -> LiveTable:
    """Append the rows with Spark's file sink, whose metadata log guarantees exactly-once output."""
    path = (location / "rows").path
    writer = rows.writeStream.format("parquet").option("path", path)
    return LiveTable(
        writer, location, lambda: location.spark.read.schema(rows.schema).parquet(path)
    )


def from_aggregate(
    aggregated_df: DataFrame, location: Location, key: Sequence[str]
) -> LiveTable:
    """Keep the aggregation in Spark's state store, and upsert the groups updated by each micro-batch."""
    table = StoredTable(location, key)
    return from_batches(
        aggregated_df, table, lambda batch_df, _: table.upsert(batch_df)
    )


def from_batches(
    stream: DataFrame,
    table: StoredTable,
    write: Callable[[DataFrame, int], None],
    view: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> LiveTable:
    """Call ``write`` with each micro-batch and its batch ID. ``view`` transforms the stored rows on read."""

    def create_if_missing() -> None:
        """Write an empty batch to create the table with its schema if no data has arrived yet."""
        if not table.exists():
            write(stream.sparkSession.createDataFrame([], stream.schema), -1)

    writer = stream.writeStream.outputMode("update").foreachBatch(write)
    return LiveTable(
        writer,
        table.versions.root,
        lambda: view(table.read().drop("batch_id")),
        create_if_missing,
    )


def merge_idempotent(
    table: StoredTable, rows: DataFrame, batch_id: int, updates: dict[str, Column]
) -> None:
    """Merge ``rows``, applying ``updates`` only once per batch. Each row stores its last batch ID to detect replays."""
    source_df = rows.withColumn("batch_id", lit(batch_id).cast("bigint"))
    merging.merge(
        table,
        source_df,
        lambda merged_df: merged_df.filter(merging.is_newer(["batch_id"])).withColumns(
            updates
        ),
    )


def increment_count(count_col: str) -> Column:
    """Return an update expression for ``merge_idempotent`` that adds the batch's count to the stored count."""
    return col(count_col) + coalesce(f"stored.{count_col}", lit(0))


def deduplicate_stream(stream: DataFrame, key: list[str]) -> DataFrame:
    """Keep the first row per key. ``dropDuplicates`` shuffles every row, so deduplicate each Arrow batch first."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(key)


@contextmanager
def _tuned_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, default to one state partition per core instead of 200, since Spark never coalesces them."""
    if not is_local(spark) or spark.conf.get(_SHUFFLE_PARTITIONS, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS)
