"""Read a stored input table as a stream, a few files per micro-batch."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortlens.sources.inputs import InputTable, require_table
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.storage.filesystem import Location
from cohortlens.storage.tables import Versions

# Split a backlog into at least this many micro-batches, so an interruption loses only part of the progress.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 1_000


def stream_table(
    data_dir: str, name: str, staging: Location, num_batches: int = MIN_BATCHES
) -> DataFrame:
    """Return the input table ``name`` as a streaming DataFrame with its declared schema.

    A Parquet folder is read in place, and files added later are picked up. Any other table, such as a single
    file, cannot be read incrementally, so it is split once into files under ``staging``, which are reused on restart.
    """
    spark, schema = staging.spark, SCHEMAS[name]
    table = require_table(spark, data_dir, name)
    read_in_place = table.is_plain_parquet and table.location.is_folder()
    source = (
        table.location
        if read_in_place
        else _stage_batch_files(table, schema, Versions(staging), num_batches)
    )
    files_per_batch = min(
        max(source.data_file_count() // num_batches, 1), MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source.path)
    )


def _stage_batch_files(
    table: InputTable, schema: str, staging_folder: Versions, num_batches: int
) -> Location:
    source_fingerprint = table.location.stamp()
    if not staging_folder.live():
        df = table.read().to(StructType.fromDDL(schema))
        rows_per_file = max(math.ceil(df.count() / num_batches), 1)
        with staging_folder.publish() as folder:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder.path)
            (folder / "_source").write_text(source_fingerprint)
    staged_location = staging_folder.require_live()[0]
    if (staged_location / "_source").read_text() != source_fingerprint:
        raise ValueError(
            f"{table.location.path} has changed since this stream began; only a Parquet folder may grow."
        )
    return staged_location
