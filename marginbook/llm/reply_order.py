"""Compute the depth-first order of reply trees of any size and depth, using only joins.

An Euler tour of a tree enters and exits each message once. The predecessor of each such *event* follows from the
message's parent, previous sibling or last child (Tarjan and Vishkin, 1985). Pointer jumping then counts the events
preceding each one, doubling the distance covered per iteration. Finished conversations are excluded from later ones.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.operators.joins import null_safe_join
from marginbook.operators.ordered import with_preceding_max
from marginbook.scratch import materialize_step


def _euler_tour_events(tree: DataFrame) -> DataFrame:
    """Build the Euler tour, in which event ``2n`` enters message ``n`` and ``2n + 1`` exits it.

    Each event initially counts only itself and points to its predecessor in ``before``.
    """
    siblings = with_preceding_max(
        tree, ["conv_id", "parent"], ["number"], {"elder": "number"}
    )
    enter_events = siblings.selectExpr(
        "conv_id",
        "number_total",
        "2 * number AS event",
        "ifnull(2 * elder + 1, nullif(2 * parent, 0)) AS before",
    )
    exit_events = (
        tree.selectExpr(
            "conv_id",
            "number_total",
            "stack(2, 2 * number + 1, 2 * number, 2 * parent + 1, 2 * number + 1) AS (event, before)",
        )
        .filter("event > 1")
        .groupBy("conv_id", "number_total", "event")
        .agg(F.max("before").alias("before"))
    )
    return enter_events.union(exit_events).selectExpr(
        "*", "1 - event % 2 AS entered", "event % 2 AS left"
    )


def _jump_pointers(events: DataFrame) -> DataFrame:
    predecessors = events.selectExpr(
        "conv_id", "event AS before", "struct(before, entered, left) AS earlier"
    )
    jumped = null_safe_join(
        events.filter("before IS NOT NULL"), predecessors, ["conv_id", "before"]
    ).selectExpr(
        "conv_id",
        "number_total",
        "event",
        "earlier.before",
        "entered + earlier.entered",
        "left + earlier.left",
    )
    return events.filter("before IS NULL").union(jumped)


def depth_first_order(tree: DataFrame) -> DataFrame:
    """Return the zero-based ``position`` and ``depth`` of each message (``conv_id``, ``number``).

    In ``tree``, the messages of each conversation must be numbered from 1 to ``number_total``. Each ``parent`` must be
    an earlier message, or 0 for the first message.
    """
    events = _euler_tour_events(
        tree.select("conv_id", "number", "number_total", "parent")
    )
    jump_distance = 1
    results = []
    while True:
        jump_distance *= 2
        # All enter events fall within the first ``2 * number_total - 2`` events of the tour.
        is_unfinished = f"2 * number_total - 2 > {jump_distance}"
        events, metrics = materialize_step(
            _jump_pointers(events),
            len(results) + 1,
            unfinished=f"count_if({is_unfinished})",
        )
        results.append(events.filter(f"NOT ({is_unfinished}) AND event % 2 = 0"))
        if not metrics["unfinished"]:
            break
        events = events.filter(is_unfinished)
    return reduce(DataFrame.union, results).selectExpr(
        "conv_id",
        "event DIV 2 AS number",
        "entered - 1 AS position",
        "entered - left - 1 AS depth",
    )
