"""Synthetic texts and small DataFrames for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "?!",
    "12 345",
    "Ünï cödé İ ß 漢字 😀 é",
    "a\0b\r\nc d e\x1ff",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key host salt salts n_rows lines kept boilerplate anchor doc slot first last start end signature "
    "fingerprint keeper digest prediction draw a.b"
).split()


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_words(text: str, interval: int, seed: int = 0) -> str:
    """Replace one word in every ``interval`` words, starting at a random offset."""
    words = text.split(" ")
    for i in range(random.Random(seed).randrange(interval), len(words), interval):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``. If ``ids`` is omitted, the texts are numbered from 0."""
    rows = list(enumerate(texts) if ids is None else zip(ids, texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def assert_conflicting_columns_preserved(row: dict) -> None:
    """Assert that the columns added by ``add_conflicting_columns`` are unchanged."""
    assert [row[name] for name in CONFLICTING_COLUMN_NAMES] == CONFLICTING_COLUMN_NAMES
