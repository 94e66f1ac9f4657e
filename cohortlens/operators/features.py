"""Aggregation of raw records into one feature row per patient.

Input schemas are documented on ``SourceTables``. Rows with a null patient id are ignored. Every aggregation also
reduces rows map-side, before the shuffle, so a patient with very many rows does not cause task skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from cohortlens.clinical import LAB_NAMES, LABS
from cohortlens.functions.numbers import finite_decimal
from cohortlens.functions.text import join_sentences
from cohortlens.operators.imputation import impute_medians
from cohortlens.operators.ranks import top_n_per_group

# Maximum number of records concatenated into each of a patient's note and condition text.
TEXTS_PER_PATIENT = 5


@dataclass(frozen=True)
class SourceTables:
    """The four source tables with standardized column names. ``line_no`` defines the row order within a source.

    - ``registry``: patient_id, default_note, default_conditions_text. The defaults apply to patients with no
      matching records. They are null, or an empty string when the entire source is missing.
    - ``encounters``: patient_id, line_no, text, icu_admit
    - ``observations``: patient_id, line_no, description, value
    - ``conditions``: patient_id, line_no, text

    ``scope`` lists additional key columns, such as the site. Ids are matched and medians computed within each scope.
    """

    registry: DataFrame
    encounters: DataFrame
    observations: DataFrame
    conditions: DataFrame
    scope: tuple[str, ...] = ()


def collect_earliest_texts(records: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Collect each patient's earliest records into ``entries``, a sorted array of (line_no, text)."""
    keys = [*scope, "patient_id"]
    earliest = top_n_per_group(
        _drop_null_patient_ids(records), keys, ["line_no"], TEXTS_PER_PATIENT
    )
    return earliest.groupBy(*keys).agg(
        sort_array(collect_list(struct("line_no", "text"))).alias("entries")
    )


def concat_entries() -> Column:
    """Concatenate the texts in ``entries``, separated by single spaces."""
    return array_join("entries.text", " ")


def aggregate_encounter_totals(
    encounters: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each patient's ``icu_admit`` (1 if any encounter was an ICU stay) and ``encounter_count``."""
    grouped = _drop_null_patient_ids(encounters).groupBy(*scope, "patient_id")
    return grouped.agg(
        F.max("icu_admit").alias("icu_admit"), count("*").alias("encounter_count")
    )


def summarize_encounters(encounters: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each patient's encounter totals, earliest ``entries`` and the ``note`` concatenated from them."""
    totals = aggregate_encounter_totals(encounters, scope)
    texts = collect_earliest_texts(encounters, scope)
    return totals.join(texts, [*scope, "patient_id"], "left").withColumn(
        "note", concat_entries()
    )


def summarize_conditions(conditions: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each patient's ``conditions_text`` (earliest diagnoses) and ``condition_count`` (all diagnoses)."""
    keys = [*scope, "patient_id"]
    texts = collect_earliest_texts(conditions, scope).select(
        *keys, concat_entries().alias("conditions_text")
    )
    totals = (
        _drop_null_patient_ids(conditions)
        .groupBy(*keys)
        .agg(count("*").alias("condition_count"))
    )
    return texts.join(totals, keys, "left")


def parse_lab_readings(observations: DataFrame) -> DataFrame:
    """Filter observations to the three labs and parse each value into ``number``, which is null if non-numeric."""
    return observations.filter(_is_lab()).withColumn(
        "number", finite_decimal(col("value"))
    )


def get_first_lab_values(
    observations: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the first numeric result of each lab for every patient with at least one observation."""
    readings = _drop_null_patient_ids(observations).withColumn(
        "number", when(_is_lab(), finite_decimal(col("value")))
    )

    def first_value(name: str) -> Column:
        is_candidate = col("number").isNotNull() & (col("description") == name)
        return min_by("number", when(is_candidate, col("line_no")))

    return readings.groupBy(*scope, "patient_id").agg(
        *(first_value(name).alias(lab) for lab, name in LAB_NAMES.items())
    )


def build_imputed_labs(
    registry: DataFrame, observations: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each registered patient's first lab values, median-imputed where missing, and each value's origin."""
    return impute_medians(
        _drop_null_patient_ids(registry).distinct(),
        get_first_lab_values(observations, scope),
        scope,
    )


def patient_features(tables: SourceTables) -> DataFrame:
    """Build one row per registered patient with text features, the ICU label and imputed labs."""
    scope = tables.scope
    patients = build_imputed_labs(tables.registry, tables.observations, scope)
    return _with_texts(patients, tables.encounters, tables.conditions, scope).select(
        *scope,
        "patient_id",
        "note",
        "icu_admit",
        "conditions_text",
        *LABS,
        "combined_text",
    )


def build_numeric_features(
    registry: DataFrame,
    encounters: DataFrame,
    observations: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the numeric subset of ``patient_features``: the imputed labs and ``icu_admit``."""
    keys = [*scope, "patient_id"]
    patients = build_imputed_labs(registry.select(*keys), observations, scope)
    return patients.join(
        aggregate_encounter_totals(encounters, scope), keys, "left"
    ).select(*keys, *LABS, "icu_admit")


def build_text_features(
    registry: DataFrame, encounters: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Build the text subset of ``patient_features``: the ``combined_text`` column."""
    patients = _with_texts(
        _drop_null_patient_ids(registry).distinct(), encounters, conditions, scope=()
    )
    return patients.select("patient_id", "combined_text")


def flag_id_presence(**sources: DataFrame) -> DataFrame:
    """Return one row per patient id found in any source, with an ``in_<source>`` flag for each source."""
    tagged_ids = (
        df.select("patient_id", lit(name).alias("source"))
        for name, df in sources.items()
    )
    flags = (bool_or(col("source") == name).alias(f"in_{name}") for name in sources)
    return (
        _drop_null_patient_ids(reduce(DataFrame.union, tagged_ids))
        .groupBy("patient_id")
        .agg(*flags)
    )


def _with_texts(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    scope: Sequence[str],
) -> DataFrame:
    keys = [*scope, "patient_id"]
    return (
        patients.join(summarize_encounters(encounters, scope), keys, "left")
        .join(summarize_conditions(conditions, scope), keys, "left")
        .withColumns(
            {
                column: coalesce(column, f"default_{column}")
                for column in ("note", "conditions_text")
            }
        )
        .withColumn(
            "combined_text", join_sentences(col("note"), col("conditions_text"))
        )
    )


def _drop_null_patient_ids(df: DataFrame) -> DataFrame:
    return df.filter(col("patient_id").isNotNull())


def _is_lab() -> Column:
    return col("description").isin(*LAB_NAMES.values())
