"""Rules for deriving ICU labels from encounters, labs and scores."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, lit, when

from cohortlens.clinical import LAB_THRESHOLDS, RISK_THRESHOLD


def icu_stay(encounter_class: Column, description: Column) -> Column:
    """Return 1 for an inpatient encounter whose description contains ``icu``, ignoring ASCII case, and 0 otherwise."""
    is_icu_stay = encounter_class.rlike(r"(?i)\Ainpatient\z") & description.rlike(
        "(?i)icu"
    )
    return when(is_icu_stay, 1).otherwise(0)


def exceeds_threshold(lab: str) -> Column:
    """Return whether the numeric column ``lab`` exceeds its threshold, or null if the value is null."""
    return col(lab) > LAB_THRESHOLDS[lab]


def any_exceeds_threshold(*labs: str) -> Column:
    """Return whether any non-null lab value exceeds its threshold. The result is never null."""
    any_abnormal = lit(False)
    for lab in labs:
        any_abnormal |= exceeds_threshold(lab).eqNullSafe(True)
    return any_abnormal


def predicts_icu(score: Column, threshold: float = RISK_THRESHOLD) -> Column:
    """Return whether a score is at or above the threshold, or null if it is null or NaN.

    NaN is handled explicitly because Spark orders it above every number.
    """
    return when(~isnan(score), score >= threshold)


def binary_label_or_null(label: Column) -> Column:
    """Return the label if it is 0 or 1, and null otherwise."""
    return when(label.isin(0, 1), label)
