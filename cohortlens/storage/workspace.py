"""Shared storage for checkpoints and for the output of jobs that do not specify an output folder."""

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import is_local
from cohortlens.storage import publishing
from cohortlens.storage.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="cohortlens-")
    # Spark reads this setting only at startup, so later changes must be applied explicitly.
    if (
        current_checkpoint_dir is None
        or urlparse(folder).path not in current_checkpoint_dir
    ):
        sc.setCheckpointDir(folder)
    return Location(spark, folder)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Resolve ``output_dir`` to a location, defaulting to a unique subfolder of the shared folder.

    ``catalog:<database>`` resolves to a subfolder of that database's location. Tables written there are published
    as views in the database.
    """
    if output_dir is None:
        return get_shared_folder(spark) / f"output-{uuid.uuid4().hex}"
    if not output_dir.startswith(publishing.CATALOG_PREFIX):
        return Location(spark, output_dir)
    database = output_dir.removeprefix(publishing.CATALOG_PREFIX)
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    folder = (
        Location(spark, spark.catalog.getDatabase(database).locationUri)
        / "cohortlens-tables"
    )
    publishing.register_output_folder(folder, database)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
