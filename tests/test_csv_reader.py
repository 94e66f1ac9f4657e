"""Tests that CSV files yield the same records or error regardless of partitioning. Malformed inputs are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from cohortlens.storage import csv_reader
from cohortlens.storage.csv_reader import MalformedCsvError, read_csv, scan_csv
from cohortlens.storage.filesystem import Location
from tests.support import rows_by_key

HEADER = "Id,PATIENT,ENCOUNTERCLASS,DESCRIPTION"
ENCOUNTER_CSV_LINES = "".join(f"e{i},p{i},wellness,visit\n" for i in range(1_000))


@pytest.fixture(params=[128 << 20, 2_500], ids=["one block", "many blocks"])
def block_bytes(request, configure) -> int:
    configure("spark.sql.files.maxPartitionBytes", request.param)
    return request.param


def encounters(data_dir: Path, content: str) -> str:
    (data_dir / "encounters.csv").write_bytes(content.encode())
    return str(data_dir)


def test_records_match_python_csv_reader_in_order(spark, tmp_path, block_bytes):
    rng, buffer = random.Random(1), io.StringIO()
    fragments = ["a", "é😀", " ", ",", '"', '""', "\n", "\r\n", "\r", '\n"', '",']
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(800)
    ]
    rows[400:400] = [["a", "b", "c"], ["over\n" * 2_000, "several", "blocks"]]
    for row in [["a", "b", "c"], *rows]:
        escaped_fields = (
            (
                '"' + f.replace('"', '""') + '"'
                if f[:1] == '"' or set(f) & set(",\r\n")
                else f
            )
            for f in row
        )
        buffer.write(",".join(escaped_fields) + rng.choice(["\n", "\r\n"]))
    assert list(csv.reader(io.StringIO(buffer.getvalue(), newline="")))[1:] == rows

    location = (
        Location(spark, encounters(tmp_path, "\ufeff" + buffer.getvalue()))
        / "encounters.csv"
    )
    records_df = scan_csv(location).sound("position")
    assert records_df.columns == ["a", "b", "c", "position"]
    assert [
        [field or "" for field in row[:3]]
        for row in records_df.orderBy("position").collect()
    ] == rows
    assert (records_df.select("position.order.block").distinct().count() > 1) == (
        block_bytes < len(buffer.getvalue())
    )


def test_unclosed_quote_raises_instead_of_loading_rest_of_file_into_one_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_reader, "MAX_RECORD_BYTES", 1_000)
    with pytest.raises(MalformedCsvError, match="Record 1001 of .* broken_quote"):
        scan_csv(
            Location(
                spark,
                encounters(
                    tmp_path,
                    f'{HEADER}\n{ENCOUNTER_CSV_LINES}e,x,y,"unclosed\n{ENCOUNTER_CSV_LINES}',
                ),
            )
        )


def test_bare_carriage_return_line_endings_raise_header_error(spark, tmp_path):
    with pytest.raises(MalformedCsvError, match="header"):
        read_csv(Location(spark, encounters(tmp_path, "a,b\r1,2\r")))


def test_quote_state_is_tracked_in_bounded_blocks_without_text_column(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []
    original_materialize = csv_reader.materialize
    monkeypatch.setattr(
        csv_reader,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    monkeypatch.setattr(csv_reader, "LINES_PER_BLOCK", 50)
    description = "line\n" * 120
    location = Location(
        spark,
        encounters(
            tmp_path,
            f'{HEADER}\ne,first,wellness,"{description}"\n{ENCOUNTER_CSV_LINES}',
        ),
    )
    result = rows_by_key(read_csv(location / "encounters.csv"), "PATIENT")
    assert len(result) == 1_001 and result["first"]["DESCRIPTION"] == description
    (quote_state_df,) = (df for df in materialized_dfs if "quoted" in df.columns)
    assert "text" not in quote_state_df.columns
    assert (
        max(size for _, size in quote_state_df.groupBy("block").count().collect()) == 50
    )
