"""Prompt templates and response parsing for text-generation providers."""

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, nullif, when

from cohortlens.functions.numbers import finite_decimal
from cohortlens.providers.generators import GenerationSettings


@dataclass(frozen=True)
class PromptSpec:
    """A prompt template whose placeholders are column names, with its output column and generation settings."""

    name: str
    template: str
    answer_column: str
    settings: GenerationSettings

    def prompt(self) -> Column:
        """Render the template with the row's values verbatim. The result is null if any of them is null."""
        parts = []
        for literal, column, _, _ in Formatter().parse(self.template):
            parts.append(lit(literal))
            if column is not None:
                parts.append(col(column).cast("string"))
        return concat(*parts)

    def answer(self, response: Column) -> Column:
        """Parse the response as the expected type, returning null if it is malformed, out of range or empty."""
        if self.settings.answer_type == "boolean":
            return when(response.rlike(r"(?i)\Atrue\.?\z"), True).when(
                response.rlike(r"(?i)\Afalse\.?\z"), False
            )
        if self.settings.answer_type == "probability":
            probability = finite_decimal(response)
            return when(probability.between(0, 1), probability)
        return nullif(response, lit(""))


# Prompt templates and their generation settings.
ICU_PROMPT = PromptSpec(
    "icu",
    "Based on these notes and labs, does this patient need ICU? Answer true or false. "
    "Notes: {note} Labs: WBC={wbc}, Hemoglobin={hemoglobin}, Creatinine={creatinine}",
    "needs_icu_bool",
    GenerationSettings("boolean", temperature=0.0),
)
RISK_PROMPT = PromptSpec(
    "risk",
    "Predict ICU-risk score 0.0-1.0. Notes: {note}. Labs: WBC={wbc}, Creatinine={creatinine}",
    "ai_icu_risk_score",
    GenerationSettings("probability", temperature=0.0),
)
SUMMARY_PROMPT = PromptSpec(
    "summary",
    "Summarize patient notes and recommend next steps. "
    "Notes: {note}. Labs: WBC={wbc}, Hemoglobin={hemoglobin}, Creatinine={creatinine}",
    "clinical_summary",
    GenerationSettings("text", temperature=0.2, max_output_tokens=256),
)
PROMPT_SPECS = (ICU_PROMPT, RISK_PROMPT, SUMMARY_PROMPT)
