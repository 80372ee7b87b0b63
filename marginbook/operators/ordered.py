"""Running totals, ranks, exact quantiles and as-of joins over groups of any size.

A window partitioned by key sorts each group in one task, which adaptive query execution cannot split. These operators
instead range-partition rows by (key, order), so a large group spans many partitions. Windows run within each
partition, and a group's aggregates from preceding partitions are joined in from a small broadcast table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from marginbook.operators.joins import null_safe_join
from marginbook.scratch import materialize

_BLOCK = "_block"

Order = Sequence[Column | str]


def _assign_range_partitions(
    rows: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition rows and add the partition id. Checkpointing gives all readers the same sampled boundaries."""
    return materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            _BLOCK, spark_partition_id()
        )
    )


def _aggregate_boundary_groups(
    partitioned: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Return ``aggregates`` for each partition's first and last group, the only ones that can span partitions.

    The result has at most two rows per shuffle partition regardless of the data, so it is safe to broadcast.
    """
    partial_aggs = partitioned.groupBy(_BLOCK, *keys).agg(*aggregates)
    if not keys:
        return partial_aggs
    group_struct = struct(*partial_aggs.columns[1:])
    boundaries = partial_aggs.groupBy(_BLOCK).agg(
        array_distinct(array(F.min(group_struct), F.max(group_struct))).alias("edges")
    )
    return boundaries.select(_BLOCK, inline("edges"))


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order_by: Order, sums: Mapping[str, str]
) -> DataFrame:
    """Add running sums within each group of ``keys``, or over all rows if ``keys`` is empty.

    ``sums`` maps output names to non-null SQL expressions. Column ``name`` is the sum up to and including the current
    row, and ``name_total`` is the group total; summing ``1`` gives the row number and row count. ``order_by`` must
    uniquely order the rows within a group.
    """
    partitioned = _assign_range_partitions(rows, keys, order_by)
    aggregates = {name: F.sum(F.expr(expr)) for name, expr in sums.items()}

    group_window = Window.partitionBy(*keys)
    preceding_partitions = group_window.orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_sums = _aggregate_boundary_groups(
        partitioned, keys, [agg.alias(name) for name, agg in aggregates.items()]
    ).select(
        _BLOCK,
        *keys,
        *(
            F.sum(name).over(preceding_partitions).alias(f"_before_{name}")
            for name in sums
        ),
        *(F.sum(name).over(group_window).alias(f"_whole_{name}") for name in sums),
    )

    partition_window = Window.partitionBy(_BLOCK, *keys).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return null_safe_join(
        partitioned, broadcast(boundary_sums), [_BLOCK, *keys], "left"
    ).select(
        *rows.columns,
        *(
            (agg.over(running_window) + zeroifnull(f"_before_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
        *(
            coalesce(f"_whole_{name}", agg.over(total_window)).alias(f"{name}_total")
            for name, agg in aggregates.items()
        ),
    )


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add cumulative counts for ``quantile`` to a histogram with one row per group and value. Nulls are not counted."""
    return with_running_sums(
        histogram,
        keys,
        [value_col],
        {"at_or_below": f"IF({value_col} IS NULL, 0, {count_col})"},
    )


def quantile(value_col: str, percent: int) -> Column:
    """Build an aggregate for the smallest value with at least ``percent`` percent of its group at or below it.

    Apply it to the output of ``with_cumulative_counts``.
    """
    return F.expr(
        f"min(IF(100 * at_or_below >= {percent} * at_or_below_total, {value_col}, NULL))"
    )


def rank_descending(
    rows: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a greater value. Scales to any number of ties."""
    rows = materialize(rows)
    value_counts = rows.groupBy(*keys, value_col).agg(count("*").alias("_ties"))
    cumulative = with_running_sums(
        value_counts, keys, [desc(value_col)], {"_reached": "_ties"}
    )
    return null_safe_join(
        rows,
        cumulative.selectExpr(*keys, value_col, f"_reached - _ties + 1 AS {rank_col}"),
        [*keys, value_col],
    )


def with_preceding_max(
    rows: DataFrame, keys: Sequence[str], order_by: Order, exprs: Mapping[str, str]
) -> DataFrame:
    """Add a column for each named SQL expression in ``exprs``, holding its maximum over the group's preceding rows.

    For a struct whose leading fields are the sort columns, this is equivalent to a lag that ignores nulls.
    """
    partitioned = _assign_range_partitions(rows, keys, order_by)
    aggregates = {name: F.max(F.expr(expr)) for name, expr in exprs.items()}

    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_maxima = _aggregate_boundary_groups(
        partitioned, keys, [agg.alias(name) for name, agg in aggregates.items()]
    ).select(
        _BLOCK,
        *keys,
        *(
            F.max(name).over(preceding_partitions).alias(f"_before_{name}")
            for name in exprs
        ),
    )

    preceding_rows = (
        Window.partitionBy(_BLOCK, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return null_safe_join(
        partitioned, broadcast(boundary_maxima), [_BLOCK, *keys], "left"
    ).select(
        *rows.columns,
        *(
            greatest(agg.over(preceding_rows), f"_before_{name}").alias(name)
            for name, agg in aggregates.items()
        ),
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_id_col: str,
    version_col: str,
) -> DataFrame:
    """Add ``version_col`` from the latest version of each event's key at or before the event time, or null if none.

    Both sides must have ``keys`` and ``time_col``; nulls in these never match. Timestamp ties resolve to the greatest
    version. The inputs are unioned into one timeline rather than joined, so the cost is a sort even when a key is
    skewed on both sides. ``event_id_col`` lets events with the same timestamp be split across partitions.
    """
    versions = versions.dropna(subset=[*keys, time_col]).selectExpr(
        *keys, time_col, f"struct({time_col}, {version_col}) AS _version"
    )
    timeline = events.withColumn("_event", lit(True)).unionByName(
        versions, allowMissingColumns=True
    )
    filled = with_preceding_max(
        timeline, keys, [time_col, "_event", event_id_col], {"_found": "_version"}
    )
    return filled.filter("_event").selectExpr(*events.columns, f"_found.{version_col}")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    For small limits, Spark optimises the row number filter into a per-task group limit before the shuffle. Above
    ``windowGroupLimitThreshold`` that does not apply, so rows are numbered across range partitions instead.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = with_running_sums(rows, keys, order_by, {rank_col: "1"})
    return ranked.filter(col(rank_col) <= limit).select(
        *rows.columns, col(rank_col).cast("int")
    )
