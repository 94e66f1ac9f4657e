"""Data profiling and data quality checks for the input tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from cohortlens.clinical import LABS
from cohortlens.functions.numbers import finite_decimal
from cohortlens.functions.vectors import vector_problem
from cohortlens.operators.ranks import exact_median, cumulative_counts

# Sketch sizes: about 1% error for distinct counts and 0.1% rank error for quantiles.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1_000


def audit_records(records: DataFrame, id_column: str, registry: DataFrame) -> DataFrame:
    """Return one row of exact counts: rows, null ids, patients, orphan rows, duplicates and max rows per patient.

    ``registry`` has one row per registered patient_id. Rows are duplicates if they match on all columns but line_no.
    """
    patient_id = col("patient_id")
    row_count = col("rows")
    patient_counts = (
        records.groupBy(*records.drop("line_no").columns)
        .agg(count("*").alias("_copies"))
        .groupBy(col(id_column).alias("patient_id"))
        .agg(F.sum("_copies").alias("rows"), count("*").alias("different_rows"))
        .join(registry.withColumn("registered", lit(True)), "patient_id", "left")
    )
    return patient_counts.agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(patient_id.isNull(), row_count)).alias("null_id_rows"),
        count(patient_id).alias("patient_count"),
        F.sum(
            when(patient_id.isNotNull() & col("registered").isNull(), row_count)
        ).alias("orphan_rows"),
        F.sum(row_count - col("different_rows")).alias("repeated_rows"),
        F.max(when(patient_id.isNotNull(), row_count)).alias("largest_patient_rows"),
    ).fillna(0)


def find_input_problems(embeddings: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per patient and data quality ``problem`` that search or scoring would silently ignore."""

    def check_lab(lab: str) -> Column:
        return when(
            col(lab).isNotNull() & finite_decimal(col(lab)).isNull(), f"bad_{lab}"
        )

    vector_checks = embeddings.select(
        "patient_id", array(vector_problem(col("embedding"))).alias("of_vector")
    )
    label_check = when(~col("icu_admit").isin(0, 1), "bad_label")
    feature_checks = features.select(
        "patient_id", array(*map(check_lab, LABS), label_check).alias("of_features")
    )
    problems = concat(
        coalesce("of_vector", lit(["no_embedding"])),
        coalesce("of_features", lit(["no_features"])),
    )
    return vector_checks.join(feature_checks, "patient_id", "full").select(
        "patient_id", explode(array_compact(problems)).alias("problem")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, non-null and distinct counts for each column, plus total characters for string columns."""
    string_df = df.select(*(df[name].cast("string") for name in df.columns))
    value_counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_stats = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("value").isNotNull(), col("count"))).alias("filled_count"),
        count("value").alias("distinct_count"),
        F.sum(length("value") * col("count")).alias("char_count"),
    )
    column_types = df.sparkSession.createDataFrame(
        df.dtypes, "column_name string, data_type string"
    )
    return (
        column_types.join(column_stats, "column_name", "left")
        .fillna(0)
        .withColumn("char_count", when(col("data_type") == "string", col("char_count")))
        .drop("data_type")
    )


def compute_exact_result_stats(observations: DataFrame) -> DataFrame:
    """Compute each test's reading and patient counts, and the count, range, mean and median of its numeric results."""
    readings = _parse_observations(observations)
    counts = (
        readings.groupBy("description", "patient_id")
        .count()
        .groupBy("description")
        .agg(
            F.sum("count").alias("reading_count"),
            count("patient_id").alias("patient_count"),
        )
    )
    is_numeric = col("number").isNotNull()
    # Give non-numeric rows zero weight instead of filtering them out, which would parse each value twice.
    filled_df = readings.withColumn("result", coalesce("number", lit(0.0)))
    cumulative_df = cumulative_counts(
        filled_df, ["description"], "result", {"readings": is_numeric}
    )
    numeric_stats = (
        cumulative_df.filter(col("readings") > 0)
        .groupBy("description")
        .agg(
            F.sum("readings").alias("number_count"),
            F.min("result").alias("min_value"),
            F.max("result").alias("max_value"),
            (F.sum(col("result") * col("readings")) / F.sum("readings")).alias(
                "mean_value"
            ),
            exact_median("result", "readings").alias("median_value"),
        )
    )
    return counts.join(numeric_stats, "description", "left").fillna({"number_count": 0})


def compute_approx_result_stats(observations: DataFrame) -> DataFrame:
    """Estimate each test's patient count, median and quintiles in one pass, using fixed-size sketches.

    The quintile endpoints are the exact minimum and maximum.
    """
    patient_hash = when(col("patient_id").isNotNull(), xxhash64("patient_id"))
    sketches = (
        _parse_observations(observations)
        .groupBy("description")
        .agg(
            count("number").alias("number_count"),
            hll_sketch_estimate(
                hll_sketch_agg(patient_hash, _DISTINCT_SKETCH_BITS)
            ).alias("approx_patients"),
            percentile_approx(
                "number", [0.5, 0.2, 0.4, 0.6, 0.8], _QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.min("number").alias("smallest"),
            F.max("number").alias("largest"),
        )
    )
    return sketches.select(
        "description",
        "number_count",
        "approx_patients",
        get("quantiles", 0).alias("approx_median"),
        concat(array("smallest"), F.slice("quantiles", 2, 4), array("largest")).alias(
            "quintiles"
        ),
    )


def _parse_observations(observations: DataFrame) -> DataFrame:
    return observations.filter(col("description").isNotNull()).withColumn(
        "number", finite_decimal(col("value"))
    )
