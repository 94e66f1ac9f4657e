"""Parse multi-site CSV exports stored as one table of raw lines: line_no, folder, file_name, line.

File names and headers vary by site, so both are treated as data: a layout table records each file's column
positions and is joined to the lines. This lets a single query plan read any number of sites.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    get,
    inline,
    lit,
    min_by,
    size,
    struct,
    transform,
    upper,
    when,
)

from cohortlens.functions.csv_fields import field_at, has_unclosed_quote, split_fields
from cohortlens.functions.labels import icu_stay
from cohortlens.operators.features import SourceTables
from cohortlens.operators.joins import broadcast_or_salted_join
from cohortlens.sources.discovery import (
    CONDITIONS,
    ENCOUNTERS,
    OBSERVATIONS,
    PATIENTS,
    RECORD_SOURCES,
    RecordSource,
    MissingIdPolicy,
)
from cohortlens.storage.workspace import materialize

LINE_STATUSES = OK, NO_ID_COLUMN, MALFORMED, NO_PATIENT = (
    "ok",
    "no_id_column",
    "malformed",
    "no_patient",
)


def select_source_files(
    lines_df: DataFrame, sources: Sequence[RecordSource] = RECORD_SOURCES
) -> DataFrame:
    """Return one row per folder and source with the highest-priority file that has data lines, if any.

    Columns: folder, source, file_name, header_line_no, header (the column names) and data_lines.
    """
    files_df = lines_df.groupBy("folder", "file_name").agg(
        F.min("line_no").alias("header_line_no"),
        min_by("line", "line_no").alias("header"),
        (F.count("*") - 1).alias("data_lines"),
    )

    def select_preferred_file(source: RecordSource) -> Column:
        priority = array_position(lit(list(source.file_names)), col("file_name"))
        file_info = struct("file_name", "header_line_no", "header", "data_lines")
        preferred_file = min_by(
            file_info, when((priority > 0) & (col("data_lines") > 0), priority)
        )
        return struct(lit(source.name).alias("source"), preferred_file.alias("file"))

    return (
        files_df.groupBy("folder")
        .agg(array(*map(select_preferred_file, sources)).alias("choices"))
        .select("folder", inline("choices"))
        .select("folder", "source", "file.*")
        .withColumn("header", split_fields(col("header")))
    )


def discover_layouts(
    lines_df: DataFrame, sources: Sequence[RecordSource] = RECORD_SOURCES
) -> DataFrame:
    """Return the selected files with their ``id_column``, 1-based ``text_positions`` and ``status``."""
    header = col("header")

    def find_id_column(source: RecordSource) -> Column:
        return get(array_intersect(lit(list(source.id_candidates)), header), 0)

    tokens = _apply_source_rule(
        sources, lambda source: lit(list(source.text_tokens)).cast("array<string>")
    )
    text_positions = transform(
        header,
        lambda name, index: when(
            exists(tokens, lambda token: upper(name).contains(token)), index + 1
        ),
    )
    missing_id_policy = _apply_source_rule(
        sources, lambda source: lit(source.without_id.value)
    )
    first_column = when(
        missing_id_policy == MissingIdPolicy.FIRST_COLUMN.value, get(header, 0)
    )
    return (
        select_source_files(lines_df, sources)
        .filter(col("file_name").isNotNull())
        .withColumn("id_column", _apply_source_rule(sources, find_id_column))
        .withColumns(
            {
                "id_column": coalesce("id_column", first_column),
                "text_positions": array_compact(text_positions),
                "status": when(col("id_column").isNotNull(), OK).otherwise(
                    missing_id_policy
                ),
            }
        )
    )


def parse_lines(
    lines_df: DataFrame, layouts_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse each data line of the files in ``layouts_df``, keeping the layout columns in ``passthrough_cols``.

    ``status`` is ``no_id_column``, ``malformed``, ``no_patient`` or ``ok``. The patient_id, text, icu_admit,
    description and value columns are null unless the status is ``ok``.
    """
    header_names = {
        "id": col("id_column"),
        "class": "ENCOUNTERCLASS",
        "description": "DESCRIPTION",
        "value": "VALUE",
    }
    positions_df = layouts_df.select(
        "folder",
        "file_name",
        "source",
        "header_line_no",
        "text_positions",
        size("header").alias("column_count"),
        *(
            array_position("header", name).cast("int").alias(f"{role}_position")
            for role, name in header_names.items()
        ),
        *passthrough_cols,
    )
    fields = col("fields")
    field_by_role = {
        role: field_at(fields, col(f"{role}_position")) for role in header_names
    }
    status = (
        when(col("id_position").isNull(), NO_ID_COLUMN)
        .when(
            has_unclosed_quote(col("line")) | (size(fields) != col("column_count")),
            MALFORMED,
        )
        .when(field_by_role["id"].isNull(), NO_PATIENT)
        .otherwise(OK)
    )
    text = when(
        size("text_positions") > 0,
        array_join(transform("text_positions", lambda pos: get(fields, pos - 1)), " "),
    ).otherwise(
        _apply_source_rule(RECORD_SOURCES, lambda source: lit(source.default_text))
    )
    parsed_cols = {
        "patient_id": field_by_role["id"],
        "text": text,
        "icu_admit": icu_stay(field_by_role["class"], field_by_role["description"]),
        "description": field_by_role["description"],
        "value": field_by_role["value"],
    }
    return (
        broadcast_or_salted_join(lines_df, positions_df, ["folder", "file_name"])
        .filter(col("line_no") > col("header_line_no"))
        .withColumn("fields", split_fields(col("line")))
        .withColumn("status", status)
        .select(
            "line_no",
            "folder",
            "file_name",
            "source",
            "line",
            "status",
            *(
                when(col("status") == OK, value).alias(name)
                for name, value in parsed_cols.items()
            ),
            *passthrough_cols,
        )
    )


def find_rejected_folders(layouts_df: DataFrame) -> DataFrame:
    """Return one row per file that causes its entire folder to be rejected, with the reason."""
    reason = concat(lit("no patient id column among: "), array_join("header", ", "))
    return layouts_df.filter(col("status") == MissingIdPolicy.ERROR.value).select(
        "folder", "source", "file_name", reason.alias("reason")
    )


def count_outcomes(lines_df: DataFrame) -> DataFrame:
    """Return folder, source, file_name and ``<outcome>_lines`` counts that sum to each file's data line count."""
    layouts_df = materialize(discover_layouts(lines_df))
    status_counts = (
        count_if(col("status") == status).alias(status) for status in LINE_STATUSES
    )
    status_counts_df = (
        parse_lines(lines_df, layouts_df)
        .groupBy("folder", "file_name")
        .agg(*status_counts)
    )
    rejected_df = (
        find_rejected_folders(layouts_df)
        .select("folder", lit(True).alias("is_rejected"))
        .distinct()
    )

    source = coalesce(
        *(
            when(col("file_name").isin(*src.file_names), src.name)
            for src in RECORD_SOURCES
        )
    )
    unparsed_count = when(col(OK).isNull(), col("count") - 1)
    outcomes = {status: col(status) for status in LINE_STATUSES} | {
        OK: when(col("is_rejected").isNull(), col(OK)),
        "site_rejected": when(col("is_rejected"), col(OK)),
        "shadowed": when(source.isNotNull(), unparsed_count),
        "unrecognised": when(source.isNull(), unparsed_count),
    }
    counts = (
        coalesce(count, lit(0)).alias(f"{outcome}_lines")
        for outcome, count in outcomes.items()
    )
    files_df = (
        lines_df.groupBy("folder", "file_name")
        .count()
        .join(status_counts_df, ["folder", "file_name"], "left")
    )
    return files_df.join(rejected_df, "folder", "left").select(
        "folder", source.alias("source"), "file_name", *counts
    )


def extract_site_records(lines_df: DataFrame, layouts_df: DataFrame) -> SourceTables:
    """Build source tables, scoped by folder, from the valid lines of all non-rejected folders."""
    folder_window = Window.partitionBy("folder")

    def is_source(source: RecordSource) -> Column:
        return col("source") == source.name

    def is_missing(source: RecordSource) -> Column:
        return ~bool_or(is_source(source) & col("id_column").isNotNull()).over(
            folder_window
        )

    registry_cols = {
        "registers": is_source(PATIENTS)
        | (is_missing(PATIENTS) & ~is_source(CONDITIONS)),
        "default_note": when(is_missing(ENCOUNTERS), ""),
        "default_conditions_text": when(is_missing(CONDITIONS), ""),
    }
    is_rejected = bool_or(col("status") == MissingIdPolicy.ERROR.value).over(
        folder_window
    )
    accepted_df = layouts_df.withColumns(
        {**registry_cols, "is_rejected": is_rejected}
    ).filter(~col("is_rejected"))

    parsed_df = materialize(
        parse_lines(lines_df, accepted_df, list(registry_cols)).drop(
            "line", "file_name", "status"
        )
    )
    common_cols = ("folder", "patient_id", "line_no")
    return SourceTables(
        registry=parsed_df.filter("registers").select(
            "folder", "patient_id", "default_note", "default_conditions_text"
        ),
        encounters=parsed_df.filter(is_source(ENCOUNTERS)).select(
            *common_cols, "text", "icu_admit"
        ),
        observations=parsed_df.filter(is_source(OBSERVATIONS)).select(
            *common_cols, "description", "value"
        ),
        conditions=parsed_df.filter(is_source(CONDITIONS)).select(*common_cols, "text"),
        scope=("folder",),
    )


def _apply_source_rule(
    sources: Sequence[RecordSource], rule: Callable[[RecordSource], Column]
) -> Column:
    """Return an expression that evaluates ``rule`` for the source named in each row's ``source`` column."""
    return coalesce(
        *(when(col("source") == source.name, rule(source)) for source in sources)
    )
