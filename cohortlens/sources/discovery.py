"""File and column discovery rules for the four record sources, whose naming varies by site."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum


class MissingIdError(ValueError):
    """Raised when a source required to build features has no patient ID column."""


class MissingIdPolicy(StrEnum):
    """How to handle a source with no recognized ID column."""

    FIRST_COLUMN = "first_column"
    SKIPPED = "skipped"
    ERROR = "error"


@dataclass(frozen=True)
class RecordSource:
    """File and column naming rules for one source."""

    name: str
    id_candidates: tuple[str, ...]
    without_id: MissingIdPolicy
    text_tokens: tuple[str, ...] = ()
    default_text: str = ""

    @property
    def file_names(self) -> tuple[str, str]:
        """The accepted file names, in order of preference."""
        return f"{self.name}.csv", f"{self.name.capitalize()}.csv"

    def id_column(self, columns: Sequence[str]) -> str | None:
        """Return the first ID candidate in ``columns`` (case-sensitive), or None if the source should be skipped."""
        id_col = next((name for name in self.id_candidates if name in columns), None)
        if id_col is not None or self.without_id is MissingIdPolicy.SKIPPED:
            return id_col
        if self.without_id is MissingIdPolicy.FIRST_COLUMN:
            return columns[0]
        raise MissingIdError(
            f"No patient id column in {self.name}: expected one of {', '.join(self.id_candidates)}, "
            f"found {', '.join(columns)}."
        )

    def text_columns(self, columns: Sequence[str]) -> list[str]:
        """Return the columns whose uppercased name contains any of ``text_tokens``, in their original order."""
        return [
            name
            for name in columns
            if any(token in name.upper() for token in self.text_tokens)
        ]


# Candidate names for the patient ID column, in order of preference.
_REGISTRY_ID_COLUMNS = ("ID", "Id", "id", "patient_id", "PATIENT")
_RECORD_ID_COLUMNS = ("PATIENT", "patient", "patient_id", "Id", "id")

PATIENTS = RecordSource("patients", _REGISTRY_ID_COLUMNS, MissingIdPolicy.FIRST_COLUMN)
ENCOUNTERS = RecordSource(
    "encounters",
    _RECORD_ID_COLUMNS,
    MissingIdPolicy.ERROR,
    ("DESCRIPTION", "REASON"),
    "No description",
)
OBSERVATIONS = RecordSource("observations", _RECORD_ID_COLUMNS, MissingIdPolicy.ERROR)
CONDITIONS = RecordSource(
    "conditions", _RECORD_ID_COLUMNS, MissingIdPolicy.SKIPPED, ("DESCRIPTION", "CODE")
)
RECORD_SOURCES = (PATIENTS, ENCOUNTERS, OBSERVATIONS, CONDITIONS)
