"""Tests for input discovery, table storage and file exports."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from cohortlens.plans import quality, sites
from cohortlens.sources.inputs import read_table
from cohortlens.storage import tables
from cohortlens.storage.csv_reader import read_csv
from cohortlens.storage.filesystem import Location
from cohortlens.storage.tables import StoredTable
from cohortlens.storage.workspace import resolve_output_folder, get_shared_folder
from tests.support import assert_same_rows, rows_by_key, collect_rows


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string").coalesce(1)


def write_files(folder: Path, **contents: str) -> str:
    for name, content in contents.items():
        (folder / f"{name}.csv").write_text(content)
    return str(folder)


def test_failed_write_preserves_previous_table_version(spark, scratch):
    table = StoredTable(scratch, ["key"])
    table.replace(make_key_value_df(spark, (1, "old")))
    failing_df = make_key_value_df(spark, (1, "new")).withColumn(
        "value", raise_error("disk full").cast("string")
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="disk full"):
            write(failing_df)
        assert collect_rows(StoredTable(scratch).read()) == [{"key": 1, "value": "old"}]

    table.replace(make_key_value_df(spark, (2, "new")))
    assert collect_rows(StoredTable(scratch).read()) == [{"key": 2, "value": "new"}]


def test_upserts_are_applied_in_order_and_compacted(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 3)
    table = StoredTable(scratch, ["key"])
    expected = {}
    for step in range(6):
        changes = {0: f"step {step}", step + 1: None}
        table.upsert(make_key_value_df(spark, *changes.items()))
        expected |= changes
        assert sorted(map(tuple, StoredTable(scratch).read().collect())) == sorted(
            expected.items()
        )
    assert len(table.versions.live()) == 3
    assert len(table.versions.superseded()) == 4


def test_small_upserts_are_compacted_without_rewriting_large_snapshot(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 3)
    table = StoredTable(scratch, ["key"])
    expected = dict(
        table.replace(
            spark.range(5_000).selectExpr("int(id) key", "md5(string(id)) value")
        ).collect()
    )
    snapshot = table.versions.live()[0]
    for step in range(8):
        changes = {0: f"step {step}", -step - 1: None}
        table.upsert(make_key_value_df(spark, *changes.items()))
        expected |= changes
    assert sorted(map(tuple, StoredTable(scratch).read().collect())) == sorted(
        expected.items()
    )
    assert table.versions.live()[0] == snapshot and len(table.versions.live()) == 3
    assert snapshot not in table.versions.superseded()


def test_default_output_folder_is_under_shared_folder(spark):
    assert resolve_output_folder(spark, None).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_csv_profiling_accepts_lowercase_or_capitalized_file_names(spark, tmp_path):
    header = "id,birthdate,deathdate,gender,city,zip\n"
    write_files(
        tmp_path,
        patients=header,
        Patients=f'{header}a,2000-01-31,,F," Ort,\n😀",007\na,,,"",NaN,7\n',
    )
    column_stats = rows_by_key(
        quality.profile_csv_exports(spark, str(tmp_path)), "table_name", "column_name"
    )
    counts = {key: list(row.values())[2:] for key, row in column_stats.items()}
    assert counts["patients", "city"] == [2, 2, 2, 10]
    assert counts["patients", "zip"] == [2, 2, 2, 4]
    assert counts["patients", "gender"] == [2, 1, 1, 1]
    assert counts["patients", "birthdate"] == [2, 1, 1, None]
    assert counts["conditions", "code"] == [0, 0, 0, 0]


def test_read_csv_raises_when_header_order_differs_from_schema(spark, tmp_path):
    write_files(tmp_path, swapped="b,a\n1,2\n")
    with pytest.raises(Exception, match="swapped.csv"):
        read_csv(
            Location(spark, str(tmp_path / "swapped.csv")), "a string, b string"
        ).collect()


def test_invalid_site_lines_are_quarantined_and_valid_lines_stored(
    spark, awkward, scratch
):
    lines = sites.load_encounters_csv(spark, awkward, scratch.path)
    assert_same_rows(
        StoredTable(scratch / "site_encounters").read(),
        lines.filter("status = 'ok'").drop("status"),
    )
    quarantined = (
        StoredTable(scratch / "site_encounters_quarantine")
        .read()
        .orderBy("line_no")
        .collect()
    )
    assert [(row.line, row.status) for row in quarantined] == [
        ('e3,002,inpatient,"cut off', "malformed"),
        ("e4,002,inpatient,ICU,,extra", "malformed"),
        ("", "malformed"),
        ('e5,"",inpatient,ICU,', "no_patient"),
        ("001,001,x", "no_id_column"),
        ('"broken', "no_id_column"),
    ]


def test_rejected_sites_are_reported(spark, awkward, scratch):
    sites.folder_patient_features(spark, awkward, scratch.path)
    report = rows_by_key(
        StoredTable(scratch / "rejected_sites").read(), "folder", "source"
    )
    assert report.keys() == {("rejected", "encounters"), ("rejected", "observations")}
    assert (
        report["rejected", "observations"]["reason"]
        == "no patient id column among: SUBJECT, VALUE"
    )
