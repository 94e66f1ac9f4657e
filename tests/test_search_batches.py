"""Tests that search sends vectors to Python workers in Arrow batches of a few MB, regardless of partition size."""

from pyspark.sql.functions import array_prepend, array_repeat, col, lit

from cohortlens.operators.search import broadcast, nearest
from cohortlens.operators.search.matches import Matches

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def patients(spark, num_rows: int):
    embedding = array_prepend(array_repeat(lit(1.0), 383), col("id").cast("double"))
    return spark.range(num_rows, numPartitions=1).select(
        col("id").alias("patient_id"), embedding.alias("embedding")
    )


def test_large_partition_is_scanned_in_small_batches(spark, configure, monkeypatch):
    class SizeLimitedMatches(Matches):
        def compare(self, base, rows=None):
            if base.nbytes > 5 << 20:
                raise MemoryError(f"Got {base.nbytes} bytes at once.")
            Matches.compare(self, base, rows)

    # Set the key through the fixture before unsetting it so the original value is restored on teardown.
    configure(ARROW_BATCH_BYTES_KEY, "64m")
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    monkeypatch.setattr(broadcast, "Matches", SizeLimitedMatches)
    hits_df = nearest(patients(spark, 1), patients(spark, 6_000), 3).orderBy("hit_rank")
    assert [hit.neighbor_id for hit in hits_df.collect()] == [0, 1, 2]


def test_user_configured_batch_size_is_preserved(spark, configure):
    configure(ARROW_BATCH_BYTES_KEY, "32m")
    nearest(patients(spark, 1), patients(spark, 5), 3)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
