"""Model comparison on held-out patients. Inputs have patient_id, the lab columns and a binary icu_admit label."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat

from cohortlens.clinical import EMBEDDING_DIM, LAB_THRESHOLDS, LABS
from cohortlens.concurrency import run_concurrently
from cohortlens.functions.draws import assign_fold
from cohortlens.operators.boosting import (
    QUANTILE_BINS,
    LabBins,
    TrainingCounts,
    TreeSettings,
    even_odds,
)
from cohortlens.operators.embedding import with_direction
from cohortlens.storage.workspace import materialize

# L2 penalty and iteration limit for the logistic regressions. Features are not standardized, so the penalty
# regularizes the small-valued embedding dimensions more strongly than the lab features.
_RIDGE_PENALTY = 0.001
_LOGISTIC_MAX_ITER = 25


def cross_validated_scores(
    patients: DataFrame, settings: Mapping[str, TreeSettings], n_folds: int
) -> DataFrame:
    """Return the ``fold`` and out-of-fold ``prob`` per ``setting`` and patient, from trees fitted on the other folds."""
    spark = patients.sparkSession
    max_bins = max(setting.bins for setting in settings.values())
    patients = materialize(
        patients.withColumn("fold", assign_fold(col("patient_id"), n_folds))
    )

    def score_fold(fold: int) -> DataFrame:
        training = TrainingCounts(
            patients.filter(col("fold") != fold), col("icu_admit"), max_bins
        )
        held_out = patients.filter(col("fold") == fold)
        for name, model in zip(settings, training.fit_each(list(settings.values()))):
            held_out = model.score(held_out, name)
        return held_out.unpivot(patients.columns, list(settings), "setting", "prob")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(score_fold, fold) for fold in range(n_folds))
        ),
    )


def labs_and_text_scores(patients: DataFrame) -> DataFrame:
    """Add ``labs_prob`` and ``combined_prob`` from two logistic regressions fitted where ``is_test`` is false.

    The first uses the lab features, the second also the ``embedding`` where valid. A linear model suits the second,
    whose signal is spread over hundreds of dimensions; using the same model type for both keeps the comparison fair.
    """
    df = materialize(with_direction(patients, "direction"))
    training = df.filter(~col("is_test"))
    has_training_rows = not training.isEmpty()

    lab_features = _lab_feature_columns(LabBins.fit(training))
    feature_sets = {
        "labs_prob": (array(*lab_features), len(lab_features)),
        "combined_prob": (
            concat(array(*lab_features), vector_to_array("direction")),
            len(lab_features) + EMBEDDING_DIM,
        ),
    }

    def fit(features: Column, n_features: int) -> LogisticRegressionModel:
        examples = training.select(
            array_to_vector(features).alias("features"), col("icu_admit").alias("label")
        )
        regression = LogisticRegression(
            family="binomial",
            regParam=_RIDGE_PENALTY,
            standardization=False,
            maxIter=_LOGISTIC_MAX_ITER,
        )
        return regression.fit(
            examples if has_training_rows else even_odds(examples, n_features)
        )

    models = run_concurrently(
        patients.sparkSession, *(partial(fit, *args) for args in feature_sets.values())
    )
    for (name, (features, _)), model in zip(feature_sets.items(), models):
        scored = model.transform(df.withColumn("features", array_to_vector(features)))
        df = scored.select(*df.columns, vector_to_array("probability")[1].alias(name))
    return df.drop("direction")


def _lab_feature_columns(bins: LabBins) -> list[Column]:
    """Return each lab's centered quantile and its square, both robust to outliers, plus the abnormal-value flags."""
    quantiles = [bins.number(lab) * (2 / QUANTILE_BINS) - 1 for lab in LABS]
    abnormal_flags = [
        (bins.filled(lab) > threshold).cast("double")
        for lab, threshold in LAB_THRESHOLDS.items()
    ]
    return [*quantiles, *(quantile**2 for quantile in quantiles), *abnormal_flags]
