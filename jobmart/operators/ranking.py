"""Top-k lists, ranks and exact quantiles that remain efficient on heavily skewed groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with the row number as ``rank``.

    Spark limits every group to ``k`` rows per task before the shuffle, as long as ``k`` is
    within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def rank_by_count(
    rows: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Add ``rank``: one plus the number of rows in the group with a greater ``count_col``.

    The window runs over the distinct counts, which are far fewer than the rows of a large group.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (F.coalesce(F.sum("tied").over(preceding_window), F.lit(0)) + 1).cast("int")
    ranks = (
        rows.groupBy(*group_cols, count_col)
        .agg(F.count("*").alias("tied"))
        .withColumn("rank", rank)
    )
    return rows.join(ranks, [*group_cols, count_col]).select(*rows.columns, "rank")


def with_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate a histogram per group and add exact, linearly interpolated quantiles.

    ``histogram`` has one row per group and distinct ``value_col``, with its frequency in ``count_col``.
    Null values are excluded from the quantiles. No task has to hold a group's values in memory.
    """
    group_window = Window.partitionBy(*group_cols)
    weight = F.expr(f"IF({value_col} IS NULL, 0, {count_col})")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum(weight).over(group_window.orderBy(value_col)),
            "size": F.sum(weight).over(group_window),
        }
    )

    def interpolate_quantile(fraction: float) -> Column:
        position = f"{fraction}D * (size - 1)"
        lower = f"min(IF(reached > floor({position}), double({value_col}), NULL))"
        upper = f"min(IF(reached > ceil({position}), double({value_col}), NULL))"
        return F.expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
        )

    return cumulative.groupBy(*group_cols).agg(
        *aggregates,
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
    )
