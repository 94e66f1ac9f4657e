"""Jobs that process raw CSV exports from many small sites, each with its own schema."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    element_at,
    lit,
    struct,
    transform,
    when,
)

from cohortlens.clinical import LABS
from cohortlens.concurrency import run_concurrently
from cohortlens.functions.numbers import finite_decimal
from cohortlens.operators.features import build_numeric_features, patient_features
from cohortlens.operators.targets import with_icu_target
from cohortlens.sources import site_exports
from cohortlens.sources.discovery import ENCOUNTERS, OBSERVATIONS, RecordSource
from cohortlens.sources.inputs import read_table, repartition_if_small
from cohortlens.storage.filesystem import Location
from cohortlens.storage.tables import StoredTable
from cohortlens.storage.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)


def export_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, per site, the file selected for each of the four sources and which sources are missing."""
    return site_exports.select_source_files(
        read_table(spark, data_dir, "export_lines")
    ).select(
        "folder",
        "source",
        "file_name",
        coalesce("data_lines", lit(0)).alias("data_lines"),
        coalesce(array_size("header"), lit(0)).alias("column_count"),
    )


def export_column_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patient ID column and the text columns detected in each site's files."""
    text_columns = transform(
        "text_positions", lambda position: element_at("header", position)
    )
    return site_exports.discover_layouts(
        read_table(spark, data_dir, "export_lines")
    ).select(
        "folder", "source", "id_column", text_columns.alias("text_columns"), "status"
    )


def site_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's loaded and rejected data lines, by reason, so that sites can fix their exports.

    A file is ``shadowed`` if the other accepted spelling of its name takes precedence, and ``unrecognised`` if its
    name matches no source. Valid lines count as ``site_rejected`` if their whole site is rejected because another
    file has no patient ID column.
    """
    return site_exports.count_outcomes(
        repartition_if_small(read_table(spark, data_dir, "export_lines"))
    )


def load_encounters_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all sites' encounters into ``site_encounters``, quarantine invalid lines and return all lines."""
    columns = [col("text").alias("note"), col("icu_admit")]
    return _load_source_lines(
        read_table(spark, data_dir, "export_lines"),
        ENCOUNTERS,
        columns,
        resolve_output_folder(spark, output_dir),
    )


def load_observations_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all sites' observations into ``site_observations``, quarantine invalid lines and return all lines."""
    value = col("value")
    columns = [
        col("description"),
        value.alias("value_text"),
        finite_decimal(value).alias("value_num"),
    ]
    return _load_source_lines(
        read_table(spark, data_dir, "export_lines"),
        OBSERVATIONS,
        columns,
        resolve_output_folder(spark, output_dir),
    )


def folder_patient_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``site_patient_features`` independently per site and write unusable sites to ``rejected_sites``."""
    output = resolve_output_folder(spark, output_dir)
    lines = read_table(spark, data_dir, "export_lines")
    layouts = materialize(site_exports.discover_layouts(lines))

    def report_rejections() -> None:
        location = output / "rejected_sites"
        count = (
            StoredTable(location)
            .replace(site_exports.find_rejected_folders(layouts))
            .count()
        )
        if count:
            logger.warning(
                "%d files made their sites unusable; the reasons are in %s",
                count,
                location.path,
            )

    def build_features() -> DataFrame:
        features = patient_features(
            site_exports.extract_site_records(repartition_if_small(lines), layouts)
        )
        return StoredTable(output / "site_patient_features").replace(features)

    return run_concurrently(spark, build_features, report_rejections)[0]


def folder_icu_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the training target per site from recorded ICU stays, falling back to abnormal labs if it has none."""
    lines = read_table(spark, data_dir, "export_lines")
    records = site_exports.extract_site_records(
        repartition_if_small(lines), site_exports.discover_layouts(lines)
    )
    features = build_numeric_features(
        records.registry, records.encounters, records.observations, records.scope
    )
    return with_icu_target(features, records.scope).drop(*LABS)


def _load_source_lines(
    lines: DataFrame, source: RecordSource, columns: list[Column], output: Location
) -> DataFrame:
    is_valid = col("status") == site_exports.OK
    bad_line = when(~is_valid, struct("file_name", "line")).alias("bad_line")
    lines = lines.filter(col("file_name").isin(*source.file_names))
    parsed = site_exports.parse_lines(
        repartition_if_small(lines), site_exports.discover_layouts(lines, [source])
    )
    parsed = materialize(
        parsed.select("line_no", "folder", "status", "patient_id", *columns, bad_line)
    )
    valid_lines = parsed.filter(is_valid).drop("status", "bad_line")
    quarantined_lines = parsed.filter(~is_valid).select(
        "line_no", "folder", "bad_line.*", "status"
    )
    run_concurrently(
        output.spark,
        lambda: StoredTable(output / f"site_{source.name}").replace(valid_lines),
        lambda: StoredTable(output / f"site_{source.name}_quarantine").replace(
            quarantined_lines
        ),
    )
    return parsed.drop("bad_line")
