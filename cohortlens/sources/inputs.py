"""Locate and read input tables from a data folder or a catalog."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.clinical import LABS
from cohortlens.functions.numbers import finite_decimal
from cohortlens.storage.filesystem import Location
from cohortlens.storage.publishing import CATALOG_PREFIX, FOLDER_PROPERTY
from cohortlens.storage.tables import StoredTable


@dataclass(frozen=True)
class InputTable:
    """A table's reader and storage location. Only plain Parquet files may be read directly, bypassing ``read``."""

    read: Callable[[], DataFrame]
    location: Location
    is_plain_parquet: bool = False


def find_table(spark: SparkSession, data_dir: str, name: str) -> InputTable | None:
    """Find the Parquet file or folder ``<name>.parquet``, or else the stored table ``name``; None if neither exists.

    This lets one job's output folder serve as the next job's data folder.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        return _find_in_catalog(
            spark, f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"
        )
    folder = Location(spark, data_dir)
    parquet = folder / f"{name}.parquet"
    stored_table = StoredTable(folder / name)
    if parquet.exists():
        return InputTable(
            partial(spark.read.parquet, parquet.path), parquet, is_plain_parquet=True
        )
    return (
        InputTable(stored_table.read, folder / name) if stored_table.exists() else None
    )


def require_table(spark: SparkSession, data_dir: str, name: str) -> InputTable:
    """Like ``find_table``, but raise ``FileNotFoundError`` if the table does not exist."""
    table = find_table(spark, data_dir, name)
    if table is None:
        raise FileNotFoundError(f"Found no table {name} in {data_dir}.")
    return table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without transforming it."""
    return require_table(spark, data_dir, name).read()


def fingerprint_inputs(
    spark: SparkSession, data_dir: str, names: Sequence[str], **parameters: object
) -> str:
    """Return a fingerprint that changes whenever any of the named input tables or the parameters change."""
    return "\n".join(
        [
            *(require_table(spark, data_dir, name).location.stamp() for name in names),
            repr(parameters),
        ]
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work; leave a large one unchanged.

    Parquet is read one row group at a time, so most of a small table's few partitions may be empty.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df


def parse_labs(features: DataFrame) -> DataFrame:
    """Select ``patient_id``, the three labs as numbers (null if invalid) and ``icu_admit`` from a feature table."""
    return features.select(
        "patient_id",
        *(finite_decimal(col(lab)).alias(lab) for lab in LABS),
        col("icu_admit").cast("bigint"),
    )


def read_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read numeric lab values and outcomes from the warehouse."""
    return parse_labs(read_table(spark, data_dir, "patient_features"))


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``patient_id`` and ``icu_admit`` for patients with a recorded outcome."""
    return (
        read_table(spark, data_dir, "patient_features")
        .select("patient_id", "icu_admit")
        .dropna()
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read notes and embeddings from the warehouse, including invalid vectors."""
    return read_table(spark, data_dir, "patient_embeddings").select(
        "patient_id", "note", "embedding"
    )


def read_new_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incoming notes, deduplicated by ``note_id``."""
    return read_table(spark, data_dir, "new_notes").dropDuplicates(["note_id"])


def _find_in_catalog(spark: SparkSession, name: str) -> InputTable | None:
    if not spark.catalog.tableExists(name):
        return None
    details = {
        row.col_name: row.data_type
        for row in spark.sql("DESCRIBE EXTENDED IDENTIFIER(?)", [name]).collect()
    }
    properties = dict(spark.sql("SHOW TBLPROPERTIES IDENTIFIER(?)", [name]).collect())
    folder = details.get("Location") or properties.get(FOLDER_PROPERTY)
    if folder is None:
        raise ValueError(
            f"{name} has no files of its own, so a resumed run could not tell whether it has changed."
        )
    return InputTable(partial(spark.table, name), Location(spark, folder))
