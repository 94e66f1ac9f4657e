"""Remove boilerplate lines repeated across a host's pages, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sort_array,
    split,
    transform,
    xxhash64,
)

from cohortlens.llm.expressions import (
    ROW_COLUMN,
    binary_search_floor,
    pack_row,
    unpack_row,
)
from cohortlens.llm.lookups import join_lookup

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3

_TRIM_CHARS = " \t\r\f\v\u00a0"


def drop_boilerplate_lines(
    docs_df: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate lines from ``text_col`` and add the counts ``n_lines`` and ``n_dropped``.

    A line is boilerplate if it occurs on strictly more than ``ratio`` of a host's pages and on at least
    ``min_pages`` pages; the minimum protects small hosts. Text is split on line feeds, and lines are compared by a
    64-bit hash after trimming whitespace. Blank lines and line order are preserved.

    Each input row, including duplicates, counts as one page and produces one output row. A line is counted once per
    page. Null text stays null, has zero lines, and still counts as a page. Null and empty hosts are grouped as one
    host. Other columns pass through, but existing ``n_lines`` and ``n_dropped`` columns are overwritten. Texts are
    never truncated, and empty input yields an empty result.

    Counting shuffles only line hashes. A host's boilerplate list is bounded by its average lines per page divided by
    ``ratio``, regardless of its page count.
    """
    if not 0 < ratio <= 1:
        raise ValueError("The boilerplate ratio must be above 0 and at most 1.")
    pages_df = pack_row(docs_df, host=coalesce(col(host_col).cast("string"), lit("")))
    lines = split(col(ROW_COLUMN)[text_col], "\n")
    boilerplate_df = _boilerplate_by_host(
        pages_df.select("host", lines.alias("lines")), ratio, min_pages
    )
    pages_df = join_lookup(
        pages_df, boilerplate_df, "host", col(ROW_COLUMN).cast("string")
    )

    def is_content(line: Column) -> Column:
        boilerplate_hashes = col("boilerplate")
        line_hash = _line_hash(line)
        return ~get(
            boilerplate_hashes, binary_search_floor(boilerplate_hashes, line_hash)
        ).eqNullSafe(line_hash)

    pages_df = pages_df.withColumn("lines", lines).withColumn(
        "kept", F.filter("lines", is_content)
    )
    n_lines, n_kept = (
        coalesce(array_size(name), lit(0)).cast("long") for name in ("lines", "kept")
    )
    return unpack_row(
        pages_df,
        {
            text_col: array_join("kept", "\n"),
            "n_lines": n_lines,
            "n_dropped": n_lines - n_kept,
        },
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARS)))


def _boilerplate_by_host(
    pages_df: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return the page count (``n_rows``) and sorted ``boilerplate`` hashes of hosts with at least ``min_pages`` pages."""
    hosts_df = (
        pages_df.groupBy("host")
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") >= min_pages)
    )
    distinct_lines = array_except(
        transform("lines", _line_hash), array(_line_hash(lit("")))
    )
    repeated_lines_df = (
        pages_df.select("host", explode(distinct_lines).alias("line"))
        .groupBy("host", "line")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    boilerplate_df = (
        join_lookup(repeated_lines_df, hosts_df, "host", col("line"), "inner")
        .filter(col("n_pages") / col("n_rows") > ratio)
        .groupBy("host")
        .agg(sort_array(collect_list("line")).alias("boilerplate"))
    )
    return hosts_df.join(boilerplate_df, "host", "left").withColumn(
        "boilerplate", coalesce("boilerplate", array())
    )
