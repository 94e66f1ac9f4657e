"""Streaming queries that each maintain one live table.

No stream uses a watermark, because late data must never be dropped. State therefore grows with the number of
keys; the recommended session keeps it off-heap in RocksDB. Each micro-batch writes only the rows it changes, and
writes are idempotent, so a stream can be stopped and resumed at any point.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    min_by,
    sort_array,
    to_date,
    when,
)

from cohortlens.clinical import LAB_THRESHOLDS, LAB_NAMES, LABS, NUM_NEIGHBORS
from cohortlens.functions.labels import predicts_icu
from cohortlens.operators import features, merging, metrics, neighborhoods
from cohortlens.operators.boosting import RiskModel
from cohortlens.operators.joins import salted_join
from cohortlens.operators.search import keep_best, nearest
from cohortlens.sources.deliveries import (
    FIELD_TYPES,
    accepted_rows,
    parse_deliveries,
    rejected_lines,
)
from cohortlens.sources.inputs import parse_labs
from cohortlens.sources.records import extract_encounters, extract_observations
from cohortlens.storage.filesystem import Location
from cohortlens.storage.tables import StoredTable
from cohortlens.storage.workspace import materialize
from cohortlens.streaming import live
from cohortlens.streaming.live import LiveTable


def first_labs(observations: DataFrame, location: Location) -> LiveTable:
    """Maintain the first numeric reading (lowest line_no) and the reading count per patient and lab."""
    readings = features.parse_lab_readings(extract_observations(observations)).dropna(
        subset=["patient_id", "number"]
    )
    first_readings = readings.groupBy(
        "patient_id", col("description").alias("lab")
    ).agg(
        F.min("line_no").alias("first_line_no"),
        min_by("number", "line_no").alias("first_number"),
        count("*").alias("reading_count"),
    )
    return live.from_aggregate(first_readings, location, ["patient_id", "lab"])


def stream_daily_abnormal_labs(
    observations: DataFrame, location: Location
) -> LiveTable:
    """Maintain the count and maximum of distinct abnormal readings per patient, lab and day."""
    threshold = coalesce(
        *(
            when(col("description") == LAB_NAMES[lab], limit)
            for lab, limit in LAB_THRESHOLDS.items()
        )
    )
    abnormal_readings = (
        features.parse_lab_readings(
            extract_observations(observations, carry=["observed_ts"])
        )
        .filter(col("number") > threshold)
        .select("patient_id", col("description").alias("lab"), "observed_ts", "number")
        .dropna()
    )
    daily_stats = (
        live.deduplicate_stream(abnormal_readings, abnormal_readings.columns)
        .groupBy("patient_id", "lab", to_date("observed_ts").alias("observed_date"))
        .agg(count("*").alias("reading_count"), F.max("number").alias("peak_value"))
    )
    return live.from_aggregate(
        daily_stats, location, ["patient_id", "lab", "observed_date"]
    )


def daily_confusion(
    scores: DataFrame, outcomes: DataFrame, location: Location
) -> LiveTable:
    """Maintain a confusion matrix per model and day, evaluated against the static ``outcomes`` table.

    The join runs per micro-batch so that skewed patient IDs can be salted; a stream-static join would not allow that.
    """
    table = StoredTable(location, ["model_name", "scored_date"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts = (
            salted_join(batch_df, outcomes, ["patient_id"])
            .groupBy("model_name", to_date("scored_ts").alias("scored_date"))
            .agg(*metrics.confusion_counts(col("icu_admit"), predicts_icu(col("prob"))))
        )
        live.merge_idempotent(
            table,
            daily_counts,
            batch_id,
            {
                name: live.increment_count(name)
                for name in ("total_eval", *metrics.CELLS)
            },
        )

    return live.from_batches(
        scores.dropna(subset=["patient_id", "model_name", "scored_ts"]),
        table,
        write_batch,
    )


def encounter_notes(encounters: DataFrame, location: Location) -> LiveTable:
    """Maintain each patient's note (from the five entries with the lowest line_no), ICU label and encounter count.

    State lives in the target table, which stores each note's five entries so late rows can be merged in order.
    """
    table = StoredTable(location, ["patient_id"])
    merged_entries = sort_array(
        coalesce(concat("stored.entries", "entries"), "entries")
    )
    updates = {
        "entries": F.slice(merged_entries, 1, features.TEXTS_PER_PATIENT),
        "icu_admit": greatest("icu_admit", "stored.icu_admit"),
        "encounter_count": live.increment_count("encounter_count"),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        live.merge_idempotent(
            table,
            features.summarize_encounters(batch_df).drop("note"),
            batch_id,
            updates,
        )

    def select_output(df: DataFrame) -> DataFrame:
        return df.select(
            "patient_id",
            features.concat_entries().alias("note"),
            "icu_admit",
            "encounter_count",
        )

    return live.from_batches(
        extract_encounters(encounters), table, write_batch, select_output
    )


def stream_latest_embeddings(
    lines: DataFrame, location: Location, quarantine: Location
) -> LiveTable:
    """Maintain each patient's latest valid JSON record (highest line_no) and the number of valid records.

    Each line_no must be unique in the input. All state lives in the target table.
    """
    table = StoredTable(location, ["patient_id"])
    quarantine_table = StoredTable(quarantine, ["line_no"])
    value_cols = ["line_no", *(name for name in FIELD_TYPES if name != "patient_id")]
    is_newer = merging.is_newer(["line_no"])
    updates = {
        column: when(is_newer, col(column)).otherwise(col(f"stored.{column}"))
        for column in value_cols
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(parse_deliveries(batch_df))
        quarantine_table.upsert(rejected_lines(parsed_df))
        valid_df = accepted_rows(parsed_df).select("patient_id", *value_cols)
        counts_df = valid_df.groupBy("patient_id").agg(
            count("*").alias("delivery_count")
        )
        latest_df = merging.latest_per_key(valid_df, table.key, ["line_no"]).join(
            counts_df, "patient_id"
        )
        live.merge_idempotent(
            table,
            latest_df,
            batch_id,
            {**updates, "delivery_count": live.increment_count("delivery_count")},
        )

    return live.from_batches(lines, table, write_batch)


def note_alerts(
    notes: DataFrame, embeddings: DataFrame, labs: DataFrame, location: Location
) -> LiveTable:
    """Score the first occurrence of each note against the static patient tables, writing one row per note."""
    table = StoredTable(location, ["note_id"])
    lab_maxima = materialize(neighborhoods.compute_lab_maxima(labs))

    def write_batch(batch_df: DataFrame, _: int) -> None:
        hits = nearest(
            materialize(batch_df), embeddings, NUM_NEIGHBORS, query_id="note_id"
        )
        table.upsert(
            neighborhoods.compute_risk_scores(
                neighborhoods.with_neighbor_columns(hits, labs), lab_maxima, "note_id"
            )
        )

    return live.from_batches(
        live.deduplicate_stream(notes.select("note_id", "embedding"), ["note_id"]),
        table,
        write_batch,
    )


def stream_note_neighbors(
    embeddings: DataFrame, notes: DataFrame, location: Location
) -> LiveTable:
    """Maintain each static note's ten nearest neighbors, ranking new patients only against the current top ten."""
    table, notes = StoredTable(location), materialize(
        notes.select("note_id", "embedding")
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        hits = nearest(notes, batch_df, NUM_NEIGHBORS, query_id="note_id")
        if table.exists():
            candidates = hits.unionByName(table.read()).drop("hit_rank").distinct()
            hits = keep_best(candidates, NUM_NEIGHBORS, "note_id").select(*hits.columns)
        table.replace(hits)

    patients = embeddings.select("patient_id", "embedding")
    return live.from_batches(
        patients,
        table,
        write_batch,
        lambda df: df.withColumnRenamed("neighbor_id", "patient_id"),
    )


def stream_predictions(
    patients: DataFrame, model: RiskModel, location: Location
) -> LiveTable:
    """Append each incoming patient's imputed labs and predicted probability exactly once, using Spark's file sink."""
    imputed_df = parse_labs(patients).select(
        "patient_id", *(model.bins.filled(lab).alias(lab) for lab in LABS)
    )
    return live.from_appends(model.score(imputed_df, "pred_prob"), location)
