"""Detect transactions and days with anomalous cost, revenue or profit, for finance to review.

Each value gets a robust z-score: its deviation from the peer group median, divided by the spread. Both statistics
are quantile-based, so outliers do not mask each other.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    percentile_approx,
    size,
    sort_array,
    unix_date,
    weekday,
    when,
)

from marginbook.functions.money import CENTS_TOTAL, size_band, total
from marginbook.functions.transactions import CLIENT_ID, CREATED, SETTLED
from marginbook.operators.joins import broadcast_if_fits, null_safe_join
from marginbook.operators.latest import latest
from marginbook.operators.sizes import memory_size_expr
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.plans.fact import build_fact
from marginbook.scratch import materialize, materialize_measured
from marginbook.sources.catalog import Sources

MEASURES = {
    "cost": "total_cost_before_vat",
    "revenue": "total_revenue_before_vat",
    "profit": "total_profit",
}

TRANSACTION_THRESHOLD = 10.0
DAY_THRESHOLD = 5.0

# Peer groups from most to least specific, as (grouping columns, minimum group size for a baseline).
# The last group is a fallback that covers every transaction.
_PEER_GROUPS = {
    "client": (
        ["txntype", "settled", "transactiondomain", "band", "clientid", "quarter"],
        100,
    ),
    "size": (["txntype", "settled", "transactiondomain", "band"], 30),
    "type": (["txntype", "settled"], 1),
}
_MIN_PEER_DAYS = 5
_SEASONAL_WINDOW_DAYS = 28
# Lower bound on the spread in currency units, so a difference of cents is not flagged when all peers are equal.
_MIN_SPREAD = 1.0
# From the 10th to the 90th percentile, a normal distribution spans this many standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563


def aggregate_transaction_measures(
    fact: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Sum the fact measures per transaction and join the attributes that define its peer groups."""
    totals_df = fact.groupBy("txn_key").agg(
        *(total(column).alias(name) for name, column in MEASURES.items())
    )
    attributes_df = latest(
        transactions_df,
        "txntype",
        "transactiondomain",
        f"({SETTLED}) IS TRUE AS settled",
        f"{size_band('txn_amount', 1)} AS band",
        f"{CLIENT_ID} AS clientid",
        f"quarter({CREATED}) AS quarter",
        f"date({CREATED}) AS day",
    )
    return totals_df.join(attributes_df.withColumnRenamed("id", "txn_key"), "txn_key")


def _compute_peer_baselines(
    measures_df: DataFrame, group_cols: list[str], min_rows: int, group_name: str
) -> DataFrame:
    decile_exprs = ", ".join(
        f"percentile_approx(double({m}), array(0.1, 0.5, 0.9), 1000) AS {m}"
        for m in MEASURES
    )
    if "clientid" in group_cols:
        measures_df = measures_df.filter("clientid IS NOT NULL")
    baseline_expr = (
        f"struct('{group_name}' AS compared_with, {decile_exprs}) AS {group_name}_norm"
    )
    baselines_df = measures_df.groupBy(*group_cols).agg(
        count("*").alias("peers"), expr(baseline_expr)
    )
    baselines_df = baselines_df.filter(f"peers >= {min_rows}").drop("peers")
    baselines_df, metrics = materialize_measured(
        baselines_df, size=memory_size_expr(baselines_df.columns)
    )
    return broadcast_if_fits(baselines_df, metrics["size"])


def _flag_anomalies(df: DataFrame, level: str, threshold: float) -> DataFrame:
    return df.selectExpr(
        f"'{level}' AS level",
        "day",
        "txntype",
        "string(clientid) AS clientid",
        "string(txn_key) AS txn_key",
        "measure",
        f"CAST(value AS {CENTS_TOTAL}) AS value",
        "expected",
        f"(value - expected) / greatest(spread, {_MIN_SPREAD}) AS score",
        "compared_with",
    ).filter(f"abs(score) >= {threshold}")


def detect_transaction_anomalies(measures_df: DataFrame) -> DataFrame:
    """Flag transactions that deviate from their most specific peer group that meets the minimum size."""
    joined_df = measures_df
    for name, (group_cols, min_rows) in _PEER_GROUPS.items():
        joined_df = null_safe_join(
            joined_df,
            _compute_peer_baselines(measures_df, group_cols, min_rows, name),
            group_cols,
            "left",
        )
    stack_args = ", ".join(f"'{name}', {name}, norm.{name}" for name in MEASURES)
    comparison_df = (
        joined_df.withColumn(
            "norm", coalesce(*(f"{name}_norm" for name in _PEER_GROUPS))
        )
        .selectExpr(
            "*",
            "norm.compared_with",
            f"stack({len(MEASURES)}, {stack_args}) AS (measure, value, deciles)",
        )
        .selectExpr(
            "*",
            "deciles[1] AS expected",
            f"(deciles[2] - deciles[0]) / {_INTERDECILE_RANGE_SIGMAS} AS spread",
        )
    )
    return _flag_anomalies(comparison_df, "transaction", TRANSACTION_THRESHOLD)


def detect_daily_anomalies(measures_df: DataFrame) -> DataFrame:
    """Flag daily totals per transaction type that deviate from a rolling median.

    The median covers the same weekday in the four weeks before and after, so it follows the trend. With too few such
    days, it falls back to all days in that window. Missing days are zero-filled for four weeks after a day with data,
    up to the last date in the dataset.
    """
    daily_df = (
        measures_df.filter("day IS NOT NULL")
        .groupBy("txntype", "day")
        .agg(*(total(m).alias(m) for m in MEASURES))
    )
    daily_df, metrics = materialize_measured(
        daily_df, last="zeroifnull(max(unix_date(day)))"
    )
    day_range_expr = f"sequence(unix_date(day), least(unix_date(day) + {_SEASONAL_WINDOW_DAYS}, {metrics['last']}))"
    date_spine_df = daily_df.selectExpr(
        "txntype",
        f"explode(transform({day_range_expr}, n -> date_from_unix_date(n))) AS day",
    )
    unpivoted_df = (
        daily_df.unionByName(date_spine_df, allowMissingColumns=True)
        .groupBy("txntype", "day")
        .agg(*(total(name).alias(name) for name in MEASURES))
        .unpivot(["txntype", "day"], list(MEASURES), "measure", "value")
    )
    series_window = Window.partitionBy("txntype", "measure")
    same_weekday_values, all_day_values = (
        collect_list("value").over(
            window.orderBy(unix_date("day")).rangeBetween(
                -_SEASONAL_WINDOW_DAYS, _SEASONAL_WINDOW_DAYS
            )
        )
        for window in (
            Window.partitionBy("txntype", "measure", weekday("day")),
            series_window,
        )
    )
    comparison_df = (
        unpivoted_df.withColumn(
            "by_weekday", size(same_weekday_values) >= _MIN_PEER_DAYS
        )
        .withColumn(
            "nearby",
            sort_array(
                when(col("by_weekday"), same_weekday_values).otherwise(all_day_values)
            ),
        )
        .withColumn("expected", expr("double(nearby[int(size(nearby) / 2)])"))
        .withColumn(
            "misses",
            percentile_approx(expr("value - expected"), [0.1, 0.9]).over(series_window),
        )
        .selectExpr(
            "*",
            f"(misses[1] - misses[0]) / {_INTERDECILE_RANGE_SIGMAS} AS spread",
            "NULL AS clientid",
            "NULL AS txn_key",
            "IF(by_weekday, 'weekday', 'season') AS compared_with",
        )
    )
    return _flag_anomalies(comparison_df, "day", DAY_THRESHOLD)


def profit_anomalies(fact: DataFrame, sources: Sources) -> DataFrame:
    """Return one row per flagged measure of a transaction or day, with ``value``, ``expected`` and a signed score."""
    measures_df = materialize(
        aggregate_transaction_measures(fact, sources.transactions)
    )
    return detect_transaction_anomalies(measures_df).union(
        detect_daily_anomalies(measures_df)
    )


def profit_anomaly_detection(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Return the transactions and days that are anomalous for their type, client and season."""
    sources = Sources.from_folder(spark, source_dir)
    return profit_anomalies(build_fact(sources, clock), sources)
