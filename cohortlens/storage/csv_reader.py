"""Parallel reader for CSV files of any size that never silently drops, truncates or merges records.

A record ends at an LF or CRLF outside a quoted field. A field is quoted only if it starts with a double quote; a
quote anywhere else is a literal character. Spark's built-in reader either does not support line breaks inside quotes
or reads each file in a single task, and it silently repairs malformed records.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from cohortlens.operators.joins import fits_broadcast, broadcast_or_salted_join
from cohortlens.storage.filesystem import Location
from cohortlens.storage.tables import StoredTable
from cohortlens.storage.workspace import materialize

logger = logging.getLogger(__name__)

# A multiline record above this size is assumed to be an unclosed quote consuming the rest of the file.
MAX_RECORD_BYTES = 32 << 20

# Quote state is tracked in blocks of at most LINES_PER_BLOCK lines; each task sorts several blocks.
LINES_PER_BLOCK, _LINES_PER_TASK = 16_384, 262_144

# Possessive quantifiers prevent regex stack overflows on long fields.
_OPENED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPENED}"|(?!")[^,]*+)'
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_ENDS_IN_QUOTES = rf'\A(?:(?:{_OPENED}"|(?!"))[^,]*+,)*+{_OPENED}\z'


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be parsed unambiguously and without data loss."""


@dataclass(frozen=True)
class CsvRecords:
    """Parsed data ``records`` from CSV files that share one ``header``.

    Each record has a ``file``, a ``position`` that sorts in file order, its raw ``text`` and its parsed ``fields``.
    Malformed records also have a ``reason``: ``broken_quote`` or ``field_count``.
    """

    header: list[str]
    records: DataFrame
    n_records: int
    n_broken: int

    @staticmethod
    def field(index: int) -> Column:
        """Return the field at a 0-based header index, or null if it is empty or missing."""
        return nullif(get("fields", index), lit(""))

    def sound(self, position: str | None = None) -> DataFrame:
        """Return valid records with the header's column names, plus a position column if ``position`` names one."""
        field_cols = (
            self.field(index).alias(name) for index, name in enumerate(self.header)
        )
        position_cols = [col("position").alias(position)] if position else []
        return self.records.filter(col("reason").isNull()).select(
            *field_cols, *position_cols
        )

    def broken(self) -> DataFrame:
        """Return the file, text and reason of each malformed record."""
        return self.records.filter(col("reason").isNotNull()).select(
            "file", "text", "reason"
        )

    def set_broken_aside(self, quarantine: Location | None) -> None:
        """Write malformed records to the ``quarantine`` table; if it is None, raise on any non-empty malformed record.

        A quoting error that spans lines always raises, since the record may contain any number of valid records.
        """
        text, reason = col("text"), col("reason")
        is_fatal = (
            text != ""
            if quarantine is None
            else (reason == "broken_quote") & text.contains("\n")
        )
        if self.n_broken and (
            bad_row := self.records.filter(reason.isNotNull() & is_fatal)
            .orderBy("position")
            .first()
        ):
            order = struct(
                *(lit(number).cast("long") for number in bad_row.position.order)
            )
            preceding_df = self.records.filter(
                (col("file") == bad_row.file) & (col("position.order") <= order)
            )
            raise MalformedCsvError(
                f"Record {preceding_df.count()} of {bad_row.file} is broken: {bad_row.reason}."
            )
        if quarantine is not None:
            StoredTable(quarantine).replace(
                self.broken() if self.n_broken else self.broken().limit(0)
            )
            if self.n_broken:
                logger.warning(
                    "%d broken records were set aside in %s",
                    self.n_broken,
                    quarantine.path,
                )


def scan_csv(location: Location) -> CsvRecords:
    """Parse a UTF-8 CSV file, or a folder of them in file name order. Every file must start with the same header."""
    records_df = _read_records(location)
    text = col("text")
    headers_df = records_df.groupBy("file").agg(
        F.min("position").alias("start"), min_by(text, "position").alias("text")
    )
    headers_df = materialize(headers_df)
    headers = (
        headers_df.select(
            _split_fields(text), text.rlike(_WELL_FORMED) & ~text.contains("\r")
        )
        .distinct()
        .take(2)
    )
    if len(headers) > 1 or not all(is_valid for _, is_valid in headers):
        raise MalformedCsvError(
            f"The header of {location.path} is broken, or not the same in all its files."
        )
    header = headers[0][0] if headers else []

    reason = when(text.contains('"') & ~text.rlike(_WELL_FORMED), "broken_quote")
    reason = reason.when(size(_split_fields(text)) != len(header), "field_count")
    data_df = broadcast_or_salted_join(
        records_df, headers_df.drop("text"), ["file"]
    ).filter(col("position") > col("start"))
    data_df = data_df.select(
        "file",
        "position",
        "text",
        _split_fields(text).alias("fields"),
        reason.alias("reason"),
    )
    return CsvRecords(
        header, data_df, *data_df.agg(count("*"), count("reason")).first()
    )


def scan_first_csv(folder: Location, names: Iterable[str]) -> CsvRecords | None:
    """Scan the first file in ``names`` that exists and has data records, or return None if there is none."""
    scans = (
        scan_csv(folder / name) for name in names if (folder / name).data_file_count()
    )
    return next((scan for scan in scans if scan.n_records), None)


def read_csv(location: Location, schema: str | None = None) -> DataFrame:
    """Read a CSV file, or a folder of them, and raise on malformed records. Empty fields are read as null.

    Without a schema every column is a string, so IDs keep their leading zeros. With a schema, a mismatched header
    or a value that cannot be cast raises an error instead of silently producing null.
    """
    return _apply_schema(scan_csv(location), schema, location)


def read_first_csv(
    folder: Location, names: Iterable[str], schema: str | None = None
) -> DataFrame | None:
    """Like ``read_csv``, but read the file selected by ``scan_first_csv``, or return None if there is none."""
    scan = scan_first_csv(folder, names)
    return scan and _apply_schema(scan, schema, folder)


def read_numbered_lines(location: Location) -> DataFrame:
    """Return each line's ``file``, ``order`` within the file and ``text``. Materialize before relying on the order."""
    # Files are read in splits. Within a split, the generated IDs increase in read order.
    order = struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    )
    df = location.spark.read.text(location.path, lineSep="\n")
    return df.select(
        col("_metadata.file_path").alias("file"),
        order.alias("order"),
        col("value").alias("text"),
    )


def _apply_schema(
    scan: CsvRecords, schema: str | None, location: Location
) -> DataFrame:
    scan.set_broken_aside(None)
    if schema is None:
        return scan.sound()
    fields = StructType.fromDDL(schema)
    if [name.lower() for name in scan.header] != [
        name.lower() for name in fields.names
    ]:
        raise MalformedCsvError(
            f"Expected the columns {fields.names} in {location.path}, but found {scan.header}."
        )

    def cast_or_raise(field: StructField) -> Column:
        text = col(field.name)
        value = col(field.name).try_cast(field.dataType)
        error = raise_error(
            f"Column {field.name} in {location.path} has a value of the wrong type."
        )
        return (
            when(text.isNotNull() & value.isNull(), error)
            .otherwise(value)
            .alias(field.name)
        )

    return scan.sound().select(*map(cast_or_raise, fields))


def _split_fields(text: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), text), lit(f",({_FIELD})"), 1)
    return when(text.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(text, ",")
    )


def _read_records(location: Location) -> DataFrame:
    """Return the file, position and text of every record, including headers."""
    opens_quote = col("text").contains('"') & col("text").rlike(_ENDS_IN_QUOTES)
    lines_df = materialize(
        read_numbered_lines(location).withColumn("opens", opens_quote)
    )
    # Fast path: if no line ends inside quotes, every line is already a complete record.
    records_df = (
        lines_df
        if lines_df.filter("opens").isEmpty()
        else _merge_multiline_records(_assign_record_numbers(lines_df))
    )
    text = when(col("text").endswith("\r"), left("text", length("text") - 1)).otherwise(
        col("text")
    )
    return records_df.select(
        "file", struct("file", "order").alias("position"), text.alias("text")
    )


def _running_quote_state(
    opens_quote: Column, stays_open: Column, window: WindowSpec
) -> Column:
    """Return whether a quote is open after each row, as ``[if starting outside quotes, if starting inside quotes]``.

    Each row either resets the state to a fixed value, toggles it, or leaves it unchanged.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    is_toggled = count_if(opens_quote & ~stays_open).over(running_window) % 2 == 1
    reset_state = last(
        when(opens_quote == stays_open, opens_quote != is_toggled), ignorenulls=True
    ).over(running_window)
    return array(
        *(
            coalesce(reset_state, lit(starts_quoted)) != is_toggled
            for starts_quoted in (False, True)
        )
    )


def _assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Flag single-line records as ``is_whole`` and assign all other lines their ``record`` number within the file."""
    lines_df = lines_df.withColumn("line", col("order.line"))
    parts_df = materialize(_find_multiline_record_parts(lines_df))
    # The lookup side is small and narrow, so use a hash join to avoid sorting the line text.
    parts_df = parts_df.hint(
        "broadcast" if fits_broadcast(parts_df) else "shuffle_hash"
    )
    return lines_df.join(parts_df, "line", "left").withColumn(
        "is_whole", col("record").isNull()
    )


def _find_multiline_record_parts(lines_df: DataFrame) -> DataFrame:
    """Return the ``line`` and ``record`` numbers of lines in multiline records, without shuffling the line text.

    A block's initial quote state is unknown, so both cases are computed. A second pass over one summary row per
    block then resolves the actual state.
    """
    block_window = Window.partitionBy("file", "block").orderBy("order.line")
    stays_open = ~col("text").contains('"') | concat(lit('"'), "text").rlike(
        _ENDS_IN_QUOTES
    )
    in_quotes = col("quoted")
    block_id = struct(
        "order.block", expr(f"line DIV {LINES_PER_BLOCK}").alias("run")
    ).alias("block")
    num_partitions = max(
        lines_df.sparkSession.sparkContext.defaultParallelism,
        lines_df.count() // _LINES_PER_TASK,
    )
    lines_df = lines_df.select(
        "file", "order", "opens", block_id, stays_open.alias("stays_open")
    )
    lines_df = lines_df.repartition(num_partitions, "file", "block")
    lines_df = lines_df.withColumn(
        "quoted", _running_quote_state(col("opens"), col("stays_open"), block_window)
    )
    completed_counts = array(
        *(
            count_if(~in_quotes[start_state]).over(block_window)
            for start_state in (0, 1)
        )
    )
    is_continuation = coalesce(lag(in_quotes).over(block_window), lit([False, True]))
    lines_df = materialize(
        lines_df.withColumns({"ended": completed_counts, "continues": is_continuation})
    )

    file_window = Window.partitionBy("file").orderBy("block")
    start_state = col("case")
    blocks_df = lines_df.groupBy("file", "block").agg(
        *(max_by(name, "order").alias(name) for name in ("quoted", "ended"))
    )
    blocks_df = blocks_df.withColumn(
        "ends_quoted", _running_quote_state(in_quotes[0], in_quotes[1], file_window)[0]
    )
    blocks_df = blocks_df.withColumn(
        "case", lag("ends_quoted", default=False).over(file_window).cast("int")
    )
    blocks_df = blocks_df.withColumn(
        "before",
        F.sum(col("ended")[start_state]).over(file_window) - col("ended")[start_state],
    )
    joined_df = broadcast_or_salted_join(
        lines_df, blocks_df.select("file", "block", "case", "before"), ["file", "block"]
    )
    record_no = (
        col("before") + col("ended")[start_state] + in_quotes[start_state].cast("int")
    )
    return joined_df.filter(
        in_quotes[start_state] | col("continues")[start_state]
    ).select("order.line", record_no.alias("record"))


def _merge_multiline_records(numbered_df: DataFrame) -> DataFrame:
    grouped_parts = numbered_df.filter(~col("is_whole")).groupBy("file", "record")
    sizes_df = grouped_parts.agg(F.sum(octet_length("text") + 1).alias("bytes"))
    if (
        oversized_row := sizes_df.filter(col("bytes") > MAX_RECORD_BYTES)
        .orderBy("file", "record")
        .first()
    ):
        raise MalformedCsvError(
            f"Record {oversized_row.record - 1} of {oversized_row.file} is broken: broken_quote."
        )
    text = array_join(sort_array(collect_list(struct("order", "text")))["text"], "\n")
    merged_df = materialize(
        grouped_parts.agg(F.min("order").alias("order"), text.alias("text")).drop(
            "record"
        )
    )
    return merged_df.unionByName(
        numbered_df.filter("is_whole").select(*merged_df.columns)
    )
