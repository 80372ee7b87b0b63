"""Exact distinct counts at every rollup level, without expanding the input for each combination of level and count.

Spark's built-in rollup shuffles every row once per level and distinct count. This module instead sorts each value's
finest-grained groups and marks each as a first occurrence starting at the first level where it differs from the
previous group. The rollup then only has to sum the first occurrences.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lag, posexplode, struct, when

from marginbook.functions.money import total


def rollup_distinct(
    rows: DataFrame,
    split: Sequence[str],
    distinct: Mapping[str, str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Roll up by the ``split`` columns; ``level`` is the number of those columns an output row is grouped by.

    ``distinct`` maps output names to string columns whose distinct non-null values are counted, and ``sums`` maps
    output names to monetary columns. A single task sorts all groups of a value, so ``split`` should have low
    cardinality, as report dimensions typically do.
    """
    # Attach the sums to the first distinct column only, to avoid double counting after the explode.
    value_groups = (
        rows.select("*", posexplode(array(*distinct.values())).alias("_kind", "_value"))
        .groupBy("_kind", "_value", *split)
        .agg(
            *(
                F.sum(when(col("_kind") == 0, col(column))).alias(name)
                for name, column in sums.items()
            )
        )
    )
    previous_group = lag(struct(*split)).over(
        Window.partitionBy("_value", "_kind").orderBy(*split)
    )
    when_clauses = " ".join(
        f"WHEN NOT {name} <=> _previous.{name} THEN {level}"
        for level, name in enumerate(split, 1)
    )
    first_changed_level = f"CASE WHEN _value IS NULL THEN NULL WHEN _previous IS NULL THEN 0 {when_clauses} END"
    partial_aggs = (
        value_groups.withColumn("_previous", previous_group)
        .groupBy(*split, "_kind", expr(first_changed_level).alias("_new_from"))
        .agg(count("*").alias("_values"), *(F.sum(name).alias(name) for name in sums))
    )
    distinct_counts = (
        expr(f"sum(IF(_kind = {i} AND _new_from <= level, _values, 0)) AS {name}")
        for i, name in enumerate(distinct)
    )
    return (
        partial_aggs.selectExpr("*", f"explode(sequence(0, {len(split)})) AS level")
        .groupBy(
            "level",
            *(
                expr(f"IF(level >= {i}, {name}, NULL) AS {name}")
                for i, name in enumerate(split, 1)
            ),
        )
        .agg(*distinct_counts, *(total(name).alias(name) for name in sums))
    )
