"""Tests that tasks that sort vectors are sized by vector count, regardless of how well the vectors compress."""

from pyspark.sql.functions import col, lit, spark_partition_id

from cohortlens import settings
from cohortlens.operators.neighborhoods import join_vectors_with_labs
from tests.support import vector


def test_sparse_vector_join_has_bounded_partition_sizes(spark, configure):
    configure(settings.VECTORS_PER_TASK, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    ids = spark.range(2_000).select(col("id").cast("string").alias("patient_id"))
    joined = join_vectors_with_labs(
        ids.withColumn("embedding", lit(vector(1.0))),
        ids.withColumn("wbc", lit(5.0)),
        "wbc",
    )
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) <= 150
