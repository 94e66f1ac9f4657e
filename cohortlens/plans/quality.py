"""Data quality and profiling jobs for the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlens.operators import profiling
from cohortlens.sources.discovery import OBSERVATIONS, RECORD_SOURCES
from cohortlens.sources.inputs import read_embeddings, read_table
from cohortlens.sources.records import RecordFolder
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.storage.csv_reader import read_first_csv
from cohortlens.storage.filesystem import Location


def raw_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, null IDs, orphan rows, duplicates and maximum rows per patient for each raw table."""
    folder = RecordFolder(spark, data_dir, *RECORD_SOURCES)
    registered_ids = folder.patient_ids().distinct()
    audits = {}
    for source in RECORD_SOURCES:
        table = folder.raw(source)
        audits[source.name] = profiling.audit_records(
            table, source.id_column(table.columns), registered_ids
        )
    return _union_reports(audits)


def profile_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the four raw CSV exports with their declared schemas and profile every column before any cleaning.

    Reconcile the statistics against the source system to detect data loss. A missing file is treated as empty.
    """
    profiles = {}
    for source in RECORD_SOURCES:
        schema = SCHEMAS[source.name]
        table = read_first_csv(Location(spark, data_dir), source.file_names, schema)
        profiles[source.name] = profiling.profile_columns(
            spark.createDataFrame([], schema) if table is None else table
        )
    return _union_reports(profiles)


def warehouse_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients with a missing or invalid embedding, lab or label that search and scoring would silently skip."""
    return profiling.find_input_problems(
        read_embeddings(spark, data_dir),
        read_table(spark, data_dir, "patient_features"),
    )


def observation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics per observation type: reading and patient counts, min, max, mean and median."""
    return profiling.compute_exact_result_stats(
        RecordFolder(spark, data_dir, OBSERVATIONS).observations()
    )


def approx_observation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate patient count, median and quintiles per observation type in a single pass."""
    return profiling.compute_approx_result_stats(
        RecordFolder(spark, data_dir, OBSERVATIONS).observations()
    )


def _union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    tagged_reports = (
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )
    return reduce(DataFrame.unionByName, tagged_reports)
