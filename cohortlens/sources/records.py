"""Load one hospital's raw records from Parquet tables or CSV files and normalize them for feature building."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from cohortlens.concurrency import run_concurrently
from cohortlens.functions.labels import icu_stay
from cohortlens.functions.text import join_fields
from cohortlens.operators.features import SourceTables
from cohortlens.sources.discovery import (
    CONDITIONS,
    ENCOUNTERS,
    OBSERVATIONS,
    PATIENTS,
    RECORD_SOURCES,
    RecordSource,
)
from cohortlens.sources.inputs import find_table
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.storage.csv_reader import CsvRecords, scan_first_csv
from cohortlens.storage.filesystem import Location
from cohortlens.storage.publishing import CATALOG_PREFIX

# CSV header names that are matched case-sensitively.
_CASE_SENSITIVE_COLUMNS = ("ENCOUNTERCLASS", "DESCRIPTION", "VALUE")


class RecordFolder:
    """Reader for a folder in which each source is ``<name>.parquet``, ``<name>.csv``, ``<Name>.csv`` or missing.

    Raises if a ``required`` source is missing, or if all four are. Malformed CSV records also raise, unless
    ``quarantine`` provides a folder for the ``<name>_quarantine`` tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *required: RecordSource,
        quarantine: Location | None = None,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._quarantine = quarantine
        self._found: dict[str, DataFrame | None] = {}
        for source in required:
            if self.raw(source) is None:
                raise FileNotFoundError(f"Found no {source.name} in {data_dir}.")
        if not required and all(self.raw(source) is None for source in RECORD_SOURCES):
            raise FileNotFoundError(f"Found no patient records in {data_dir}.")

    def raw(self, source: RecordSource) -> DataFrame | None:
        """Return the source with its raw columns, or None if it is missing or is a CSV file with no data rows."""
        if source.name not in self._found:
            self._found[source.name] = self._find(source)
        return self._found[source.name]

    def records(self) -> SourceTables:
        """Load all four sources concurrently and return them normalized."""
        run_concurrently(
            self._spark, *(partial(self.raw, source) for source in RECORD_SOURCES)
        )
        return SourceTables(
            self.registry(), self.encounters(), self.observations(), self.conditions()
        )

    def patient_ids(self) -> DataFrame:
        """Return IDs from the patients source, falling back to encounters and observations. Duplicates are kept."""
        patients_df = self.raw(PATIENTS)
        if patients_df is None:
            return (
                self.encounters()
                .select("patient_id")
                .union(self.observations().select("patient_id"))
            )
        return patients_df.select(_patient_id_column(patients_df, PATIENTS))

    def registry(self) -> DataFrame:
        """Return patient IDs with their default note and conditions text."""
        return self.patient_ids().withColumns(
            {
                "default_note": self._default_text(ENCOUNTERS),
                "default_conditions_text": self._default_text(CONDITIONS),
            }
        )

    def encounters(self) -> DataFrame:
        """Return encounters in the normalized schema; empty if the source is missing."""
        return extract_encounters(self._raw_or_empty(ENCOUNTERS))

    def observations(self) -> DataFrame:
        """Return observations in the normalized schema; empty if the source is missing."""
        return extract_observations(self._raw_or_empty(OBSERVATIONS))

    def conditions(self) -> DataFrame:
        """Return conditions in the normalized schema; empty if the source is missing or has no ID column."""
        return extract_conditions(self._raw_or_empty(CONDITIONS))

    def _find(self, source: RecordSource) -> DataFrame | None:
        table = find_table(self._spark, self._data_dir, source.name)
        if table is not None:
            # In the encounters table ``id`` is the encounter ID, so rename it to avoid matching it as the patient ID.
            return (
                table.read().withColumnRenamed("id", "encounter_id")
                if source is ENCOUNTERS
                else table.read()
            )
        if self._data_dir.startswith(CATALOG_PREFIX):
            return None
        scan = scan_first_csv(Location(self._spark, self._data_dir), source.file_names)
        if scan is None:
            return None
        df = _normalize_column_names(scan, source)
        scan.set_broken_aside(
            self._quarantine and self._quarantine / f"{source.name}_quarantine"
        )
        return df

    def _is_absent(self, source: RecordSource) -> bool:
        df = self.raw(source)
        return df is None or source.id_column(df.columns) is None

    def _raw_or_empty(self, source: RecordSource) -> DataFrame:
        if self._is_absent(source):
            return self._spark.createDataFrame([], SCHEMAS[source.name]).limit(0)
        return self.raw(source)

    def _default_text(self, source: RecordSource) -> Column:
        return lit("" if self._is_absent(source) else None).cast("string")


def extract_encounters(df: DataFrame) -> DataFrame:
    """Extract the text and ICU admission flag from each raw encounter."""
    icu_flag = icu_stay(
        _optional_column(df, "encounterclass"), _optional_column(df, "description")
    )
    return df.select(
        _patient_id_column(df, ENCOUNTERS),
        _position(df),
        _text_column(df, ENCOUNTERS),
        icu_flag.alias("icu_admit"),
    )


def extract_observations(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Extract the test name and unparsed result from each raw observation, passing through the ``carry`` columns."""
    test_name = _optional_column(df, "description")
    raw_value = _optional_column(df, "value")
    return df.select(
        _patient_id_column(df, OBSERVATIONS),
        _position(df),
        test_name,
        raw_value,
        *carry,
    )


def extract_conditions(df: DataFrame) -> DataFrame:
    """Extract the diagnosis text from each raw condition."""
    return df.select(
        _patient_id_column(df, CONDITIONS), _position(df), _text_column(df, CONDITIONS)
    )


def _normalize_column_names(scan: CsvRecords, source: RecordSource) -> DataFrame:
    """Rename recognised CSV columns to their table names and suffix the others with their position.

    Columns are matched against the raw header because Spark resolves column names case-insensitively.
    """
    column_names = [
        f"{name}_{position}" for position, name in enumerate(scan.header, start=1)
    ]
    rename_map = {name: name.lower() for name in _CASE_SENSITIVE_COLUMNS} | {
        source.id_column(scan.header): "patient_id"
    }
    for name in rename_map.keys() & scan.header:
        column_names[scan.header.index(name)] = rename_map[name]
    return scan.sound(position="line_no").toDF(*column_names, "line_no")


def _patient_id_column(df: DataFrame, source: RecordSource) -> Column:
    return (
        _quoted_column(source.id_column(df.columns)).cast("string").alias("patient_id")
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _optional_column(df: DataFrame, name: str) -> Column:
    matched_col = next(
        (_quoted_column(column) for column in df.columns if column.lower() == name),
        lit(None),
    )
    return matched_col.cast("string").alias(name)


def _text_column(df: DataFrame, source: RecordSource) -> Column:
    fields = [_quoted_column(name) for name in source.text_columns(df.columns)]
    return join_fields(fields, source.default_text).alias("text")


def _position(df: DataFrame) -> Column:
    """Return a sort key: the source's ``line_no`` if present, otherwise file path and row order within the file."""
    if "line_no" in df.columns:
        is_csv_position = isinstance(df.schema["line_no"].dataType, StructType)
        return col("line_no") if is_csv_position else col("line_no").cast("bigint")
    return struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    ).alias("line_no")
