"""Jobs that evaluate external models and simple lab rules against recorded ICU outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from cohortlens.clinical import LAB_THRESHOLDS
from cohortlens.functions.labels import any_exceeds_threshold, predicts_icu
from cohortlens.operators import metrics
from cohortlens.operators.joins import salted_join
from cohortlens.sources.inputs import read_labs, read_outcomes, read_table


def score_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at a threshold of 0.5."""
    counts = metrics.confusion_counts(col("label"), predicts_icu(col("score")))
    return _read_labeled_scores(spark, data_dir).groupBy("model_name").agg(*counts)


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, accuracy, F1, log loss and exact ROC AUC for each model."""
    evaluation = metrics.evaluate(
        _read_labeled_probabilities(spark, data_dir), ["model_name"]
    )
    return evaluation.select("model_name", "total", *metrics.METRICS)


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, precision and recall at every possible alert threshold."""
    return metrics.threshold_sweep(
        _read_labeled_probabilities(spark, data_dir), ["model_name"]
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed ICU admission rate in ten equal-width bins."""
    return metrics.calibration(
        _read_labeled_probabilities(spark, data_dir), ["model_name"]
    )


def lab_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices for the lab thresholds used for fallback labels, individually and combined."""
    rules = {
        **{lab: any_exceeds_threshold(lab) for lab in LAB_THRESHOLDS},
        "either": any_exceeds_threshold(*LAB_THRESHOLDS),
    }
    rule_structs = (
        struct(
            lit(name).alias("rule_name"),
            *metrics.confusion_counts(col("icu_admit"), rule)
        )
        for name, rule in rules.items()
    )
    return (
        read_labs(spark, data_dir)
        .agg(array(*rule_structs).alias("rules"))
        .select(inline("rules"))
    )


def _read_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model_name, score and label for every logged score with a model name and a recorded outcome."""
    scores = read_table(spark, data_dir, "outside_scores").dropna(
        subset=["patient_id", "model_name"]
    )
    labeled_scores = salted_join(scores, read_outcomes(spark, data_dir), ["patient_id"])
    return labeled_scores.select(
        "model_name", col("prob").alias("score"), col("icu_admit").alias("label")
    )


def _read_labeled_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_labeled_scores(spark, data_dir).filter(col("score").between(0, 1))
