"""Column expressions for parsing CSV records whose schema is not known in advance.

``from_csv`` is unsuitable because it requires one schema for all rows and does not report unclosed quotes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Matches a comma followed by unquoted and quoted segments. Possessive quantifiers prevent a stack overflow
# on long fields.
_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'


def split_fields(line: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Quoted fields may contain commas and line breaks."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the record ends inside a quoted segment."""
    return ~line.rlike(r'\A[^"]*+(?:"[^"]*+"[^"]*+)*+\z')


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if the field is empty or the position is 0 or null."""
    return nullif(get(fields, position - 1), lit(""))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
