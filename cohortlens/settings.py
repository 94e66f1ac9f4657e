"""Size limits that can be tuned per Spark session. They affect execution only and never change results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a join key with more rows, or a ranked group with more distinct values, is split across tasks.
ROWS_PER_TASK = IntSetting("spark.cohortlens.rowsPerTask", 1_000_000)

# Maximum number of narrow rows, such as keys or file layouts, to broadcast to avoid shuffling a large table.
BROADCAST_ROWS = IntSetting("spark.cohortlens.broadcastRows", 500_000)

# Maximum number of vectors a search may broadcast. The default is about 50 MB at 384 floats per vector.
BROADCAST_VECTORS = IntSetting("spark.cohortlens.broadcastVectors", 32_768)

# Approximate number of vectors from each side that one task of a partitioned search holds in memory.
VECTORS_PER_TASK = IntSetting("spark.cohortlens.vectorsPerTask", 32_768)
