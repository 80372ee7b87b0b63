"""Transaction ingestion audits: load lag, duplicates, redeliveries and status changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from marginbook.functions.money import total
from marginbook.functions.times import truncate_to_month, seconds_between
from marginbook.functions.transactions import MODIFIED
from marginbook.operators.joins import filter_by_keys
from marginbook.operators.ordered import (
    with_cumulative_counts,
    with_preceding_max,
    quantile,
)
from marginbook.sources.catalog import Sources

LATE_AFTER_SECONDS = 24 * 3600


def load_lag(transactions: DataFrame) -> DataFrame:
    """Summarize deliveries, duplicates, redeliveries and lag (seconds from last modification to load) per load day.

    Deliveries with a null ``loaddate`` are grouped under a null day. Watermark-based loads never pick them up.
    """
    lag_expr = f"bigint(floor({seconds_between(MODIFIED, 'loaddate')})) AS lag"
    histogram = (
        transactions.groupBy("id", "loaddate", expr(lag_expr))
        .count()
        .groupBy(expr("date(loaddate) AS load_day"), "lag")
        .agg(count("*").alias("deliveries"), expr("sum(count - 1) AS copies"))
    )
    daily_stats = (
        with_cumulative_counts(histogram, ["load_day"], "lag", "deliveries")
        .groupBy("load_day")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("copies").alias("copies"),
            expr(f"sum(IF(lag > {LATE_AFTER_SECONDS}, deliveries, 0)) AS late_rows"),
            quantile("lag", 50).alias("median_lag"),
            F.max("lag").alias("max_lag"),
        )
    )
    # Every dated delivery after an id's first is a redelivery, so subtracting first deliveries avoids a join on id.
    first_counts = (
        transactions.groupBy("id")
        .agg(expr("date(min(loaddate)) AS load_day"))
        .groupBy("load_day")
        .count()
    )
    return daily_stats.join(first_counts, "load_day", "left").selectExpr(
        "load_day",
        "deliveries",
        "copies",
        "IF(load_day IS NULL, 0, deliveries - zeroifnull(count)) AS redeliveries",
        "late_rows",
        "median_lag",
        "max_lag",
    )


def status_changes(transactions: DataFrame) -> DataFrame:
    """Aggregate transitions between consecutive deliveries of a transaction by type, old status and new status."""
    is_redelivered = (
        "min(loaddate) != max(loaddate) OR count(loaddate) BETWEEN 1 AND count(*) - 1"
    )
    redelivered = (
        transactions.groupBy("id")
        .agg(expr(is_redelivered).alias("varies"))
        .filter("varies")
        .select("id")
    )
    status_rows = transactions.select(
        "id", "loaddate", "txntype", "transactionstatus", "isreversedflag", "txn_amount"
    )
    deliveries = filter_by_keys(status_rows, redelivered).distinct()
    transitions = with_preceding_max(
        deliveries,
        ["id"],
        ["loaddate"],
        {"earlier": "struct(loaddate, transactionstatus, isreversedflag)"},
    )
    return (
        transitions.filter("earlier IS NOT NULL")
        .selectExpr(
            "*",
            "earlier.transactionstatus AS old_status",
            "transactionstatus AS new_status",
        )
        .groupBy("txntype", "old_status", "new_status")
        .agg(
            count("*").alias("changes"),
            expr(
                "count_if(isreversedflag AND earlier.isreversedflag IS NOT TRUE) AS newly_reversed"
            ),
            expr(
                f"count_if({truncate_to_month('earlier.loaddate')} != {truncate_to_month('loaddate')}) AS crossed_month"
            ),
            total("txn_amount").alias("amount"),
        )
    )


def audit_load_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report transaction load lag and redelivery counts."""
    return load_lag(Sources.from_folder(spark, source_dir).transactions)


def transaction_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report status changes and reversals of redelivered transactions, and how many restate an earlier month."""
    return status_changes(Sources.from_folder(spark, source_dir).transactions)
