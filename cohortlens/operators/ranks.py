"""Order statistics over groups of any size: top-N rows, cumulative counts and exact medians."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, shiftright, when

from cohortlens.functions.numbers import quantize
from cohortlens.settings import ROWS_PER_TASK
from cohortlens.storage.workspace import materialize

# Significant bits kept when quantizing values into fine and coarse bands. A double has 53, so a fine band holds at
# most 2^20 distinct values, and a coarse band at most 2^20 fine bands.
BAND_BITS = (33, 13)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in the column named by ``rank``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= n)


def cumulative_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Compute cumulative counts over each group's distinct values, which must be non-null numbers.

    For every ``name: condition`` in ``conditions`` the result has ``name`` (matching rows with this value),
    ``name_below`` (with a smaller value) and ``name_total`` (in the whole group).

    Each window partition runs in a single task. If any group has too many distinct values for that, values are
    bucketed into bands, and the cumulative sum within each band is added to the subtotals of the preceding bands.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )
    value_counts = materialize(value_counts)
    oversized_groups = (
        value_counts.groupBy(*group_cols)
        .count()
        .filter(col("count") > ROWS_PER_TASK.of(df.sparkSession))
    )
    return _banded_cumulative_sum(
        value_counts,
        group_cols,
        value_col,
        list(conditions),
        () if oversized_groups.isEmpty() else BAND_BITS,
    )


def value_at_rank(value_col: str, count_col: str, position: Column) -> Column:
    """Aggregate ``cumulative_counts`` output to the value at a 1-based position, weighted by ``count_col``."""
    count_below = col(f"{count_col}_below")
    return F.max(
        when(
            (count_below < position) & (position <= count_below + col(count_col)),
            col(value_col),
        )
    )


def median_positions(size: Column) -> tuple[Column, Column]:
    """Return the two 1-based positions whose values average to the median; they are equal when ``size`` is odd."""
    return shiftright(size + 1, 1), shiftright(size + 2, 1)


def exact_median(value_col: str, count_col: str) -> Column:
    """Aggregate ``cumulative_counts`` output to the exact median weighted by ``count_col``; null if no rows count."""
    lower, upper = (
        value_at_rank(value_col, count_col, position)
        for position in median_positions(col(f"{count_col}_total"))
    )
    return lower / 2 + upper / 2


def _banded_cumulative_sum(
    value_counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_cols: Sequence[str],
    band_bits: Sequence[int],
) -> DataFrame:
    def sum_preceding(count_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(value_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(count_col).over(window) - col(count_col)

    if not band_bits:
        return value_counts.select(
            "*",
            *(
                sum_preceding(name, *group_cols).alias(f"{name}_below")
                for name in count_cols
            ),
            *(
                F.sum(name).over(Window.partitionBy(*group_cols)).alias(f"{name}_total")
                for name in count_cols
            ),
        )

    band_col = f"_band_{band_bits[0]}"
    banded_df = value_counts.withColumn(
        band_col, quantize(col(value_col), band_bits[0])
    )
    subtotals = banded_df.groupBy(*group_cols, band_col).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets = _banded_cumulative_sum(
        subtotals, group_cols, band_col, count_cols, band_bits[1:]
    ).drop(*count_cols)
    totals = {
        f"{name}_below": col(f"{name}_below")
        + sum_preceding(name, *group_cols, band_col)
        for name in count_cols
    }
    return (
        banded_df.join(offsets, [*group_cols, band_col])
        .withColumns(totals)
        .drop(band_col)
    )
