"""Checkpointing and cleanup helpers that free executor disk space between the phases of a job."""

import gc

from pyspark.sql import DataFrame, SparkSession

from cohortlens.storage.workspace import materialize


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and clean up its upstream shuffle files.

    Spark would otherwise retain those files until their shuffle dependencies are garbage collected.
    """
    checkpointed_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Prompt Spark to free the memory held by unreferenced plans and broadcasts.

    Spark only detects them after a garbage collection, first in Python and then in the JVM.
    """
    gc.collect()
    spark._jvm.System.gc()
