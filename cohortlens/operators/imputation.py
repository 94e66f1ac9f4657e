"""Median, mean and nearest-neighbour imputation of missing lab values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit, when

from cohortlens.clinical import LABS
from cohortlens.operators.joins import salted_join, with_scalar_aggregates
from cohortlens.operators.ranks import (
    exact_median,
    median_positions,
    cumulative_counts,
    value_at_rank,
)
from cohortlens.storage.workspace import materialize


def impute_medians(
    registry: DataFrame, measured: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the three labs to ``registry``, imputed with exact medians, and a ``<lab>_origin`` column for each.

    Both inputs have one row per patient. First, patients in ``measured`` who are missing a lab get the median
    over all measured patients, registered or not. The remaining registered patients then get the median of the
    partially imputed registry. A lab with no values in the scope stays null.
    """
    patients = materialize(
        registry.withColumn("_registered", lit(True)).join(
            measured.withColumn("_observed", lit(True)), [*scope, "patient_id"], "full"
        )
    )
    medians = _two_pass_medians(patients, scope)
    registered = patients.filter("_registered")
    if scope:
        registered = salted_join(registered, medians, scope, "left")
    else:
        registered = registered.withColumns(
            {
                name: lit(median).cast("double")
                for name, median in medians.first().asDict().items()
            }
        )

    imputed_cols = []
    for lab in LABS:
        value, origin = coalesce_with_source(
            {
                "measured": col(lab),
                "observed_median": when(
                    col("_observed"), col(f"{lab}_observed_median")
                ),
                "registry_median": col(f"{lab}_registry_median"),
            }
        )
        imputed_cols += [
            value.alias(lab),
            coalesce(origin, lit("none")).alias(f"{lab}_origin"),
        ]
    return registered.select(*registry.columns, *imputed_cols)


def coalesce_with_source(candidates: Mapping[str, Column]) -> tuple[Column, Column]:
    """Return the value and name of the first non-null candidate."""
    names = (
        when(candidate.isNotNull(), name) for name, candidate in candidates.items()
    )
    return coalesce(*candidates.values()), coalesce(*names)


def compute_lab_means(labs: DataFrame) -> DataFrame:
    """Return a single row with each lab's mean as ``<lab>_mean``, defaulting to 0 for a lab with no values."""
    return labs.agg(
        *(coalesce(avg(lab), lit(0.0)).alias(f"{lab}_mean") for lab in LABS)
    )


def impute_means(labs: DataFrame) -> DataFrame:
    """Impute each missing lab with its mean, and record the number of imputed labs per row in ``filled_count``."""
    imputed_cols = {lab: coalesce(lab, f"{lab}_mean") for lab in LABS}
    null_count = sum(col(lab).isNull().cast("int") for lab in LABS)
    return (
        with_scalar_aggregates(labs, compute_lab_means(labs))
        .withColumns({"filled_count": null_count, **imputed_cols})
        .select(*labs.columns, "filled_count")
    )


def impute_from_neighbors(labs: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Estimate each missing lab as the mean of the neighbours' non-null values, falling back to the global mean.

    ``neighbors`` has one row per patient_id and neighbour, with the neighbour's lab values.
    """
    missing_labs = labs.unpivot("patient_id", list(LABS), "lab", "own").filter(
        col("own").isNull()
    )
    neighbor_stats = (
        neighbors.unpivot("patient_id", list(LABS), "lab", "donated")
        .groupBy("patient_id", "lab")
        .agg(
            avg("donated").alias("donor_mean"),
            count("donated").cast("int").alias("donor_count"),
        )
    )
    global_mean = coalesce(
        *(when(col("lab") == lab, col(f"{lab}_mean")) for lab in LABS)
    )
    estimate, origin = coalesce_with_source(
        {"neighbors": col("donor_mean"), "table": global_mean}
    )
    return with_scalar_aggregates(
        missing_labs.join(neighbor_stats, ["patient_id", "lab"], "left"),
        compute_lab_means(labs),
    ).select(
        "patient_id",
        "lab",
        estimate.alias("estimate"),
        coalesce("donor_count", lit(0)).alias("donor_count"),
        origin.alias("origin"),
    )


def _two_pass_medians(patients: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute ``<lab>_observed_median`` and ``<lab>_registry_median`` per scope from a single ranking.

    After the first imputation pass, the registry contains its measured values plus ``null_count`` copies of the
    observed median. The value at rank p of that list is the observed median, clamped between the measured values
    at ranks p - null_count and p. The registry median therefore needs no second ranking.
    """
    is_measured = col("number").isNotNull()
    is_registered = col("_registered")
    readings = (
        patients.filter("_observed").unpivot(
            [*scope, "_registered"], list(LABS), "lab", "number"
        )
        # Only the total null count matters, so nulls can take any placeholder value.
        .withColumn("value", coalesce("number", lit(0.0)))
    )
    count_conditions = {
        "measured": is_measured,
        "own": is_measured & is_registered,
        "gaps": ~is_measured & is_registered,
    }
    ranked = cumulative_counts(readings, [*scope, "lab"], "value", count_conditions)

    null_count = col("gaps_total")
    total_count = col("own_total") + null_count
    observed_median = exact_median("value", "measured")
    lower, upper = (
        least(
            greatest(observed_median, value_at_rank("value", "own", rank - null_count)),
            value_at_rank("value", "own", rank),
        )
        for rank in median_positions(total_count)
    )
    medians = ranked.groupBy(*scope, "lab").agg(
        observed_median.alias("observed_median"),
        when(F.max(total_count) > 0, lower / 2 + upper / 2).alias("registry_median"),
    )
    return medians.groupBy(*scope).agg(
        *(
            F.max(when(col("lab") == lab, col(median_col))).alias(f"{lab}_{median_col}")
            for lab in LABS
            for median_col in ("observed_median", "registry_median")
        )
    )
