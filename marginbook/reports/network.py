"""Payment network reports: interchange, tariffs and commit latency."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from marginbook.functions.money import LINE_TOTAL, total
from marginbook.functions.times import seconds_between
from marginbook.functions.transactions import (
    COMMITTED,
    CREATED,
    CREDIT,
    DEBIT,
    OFF_US,
    SETTLED,
)
from marginbook.operators.latest import latest
from marginbook.operators.ordered import with_cumulative_counts, quantile
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.plans.costs import COSTS
from marginbook.plans.rules import compute_line_totals
from marginbook.plans.terms import network_tariff
from marginbook.sources.catalog import Sources

TARIFF_FACTORS = (Decimal("0.90"), Decimal("1.10"), Decimal("1.25"))


def compute_interchange_position(transactions: DataFrame) -> DataFrame:
    """Aggregate off-us interchange paid and earned by commit date, with the running net position."""
    off_us_df = latest(
        transactions,
        f"date({COMMITTED}) AS day",
        f"{DEBIT} AS debit",
        "interchange_amount",
        where=f"{SETTLED} AND {OFF_US} AND {COMMITTED} IS NOT NULL AND ({DEBIT} OR {CREDIT})",
    )
    daily_df = off_us_df.groupBy("day").agg(
        count_if("debit").alias("debits"),
        expr("count_if(NOT debit) AS credits"),
        expr("count_if(interchange_amount IS NULL) AS null_amounts"),
        total("IF(debit, interchange_amount, NULL)", LINE_TOTAL).alias("paid"),
        total("IF(debit, NULL, interchange_amount)", LINE_TOTAL).alias("earned"),
        total("IF(debit, -interchange_amount, interchange_amount)", LINE_TOTAL).alias(
            "net"
        ),
    )
    # The unpartitioned window is safe: one row per calendar day fits in a single task.
    return daily_df.withColumn(
        "running_net", F.sum("net").over(Window.orderBy("day")).cast(LINE_TOTAL)
    )


def simulate_tariff_costs(sources: Sources, factors: Sequence[Decimal]) -> DataFrame:
    """Compute costs by transaction type with all tariffs scaled by each factor, against a baseline factor of 1.

    The scenarios use the production cost rules, including rounding, and share one pass over the transactions.
    """
    factors_sql = ", ".join(
        f"CAST({factor} AS decimal(3,2))" for factor in sorted({Decimal(1), *factors})
    )

    def with_scaled_tariff(
        df: DataFrame, sources: Sources, clock: datetime
    ) -> DataFrame:
        df = network_tariff(df, sources, clock).selectExpr(
            "*", f"explode(array({factors_sql})) AS factor"
        )
        return df.withColumn("tariff", expr("round(tariff * factor, 4)"))

    rules = (
        replace(rule, lookups=(with_scaled_tariff,))
        for rule in COSTS.rules
        if rule.lookups == (network_tariff,)
    )
    costs_df = (
        compute_line_totals(
            [COSTS.only(*rules)], sources, REPORTING_CLOCK, "factor", "txntype"
        )
        .groupBy("factor", "txntype")
        .agg(
            count("*").alias("book_rows"),
            total("before_vat", LINE_TOTAL).alias("cost_before_vat"),
            total("after_vat", LINE_TOTAL).alias("cost_after_vat"),
        )
    )
    baseline_cost = (
        "max(IF(factor = 1, cost_before_vat, NULL)) OVER (PARTITION BY txntype)"
    )
    return costs_df.withColumn(
        "change", expr(f"CAST(cost_before_vat - {baseline_cost} AS {LINE_TOTAL})")
    )


def compute_commit_latency(transactions: DataFrame) -> DataFrame:
    """Compute exact creation-to-commit latency percentiles by type, creation weekday (Monday is 1) and hour."""
    group_cols = ["txntype", "weekday", "hour"]
    delay_ms = f"IF({COMMITTED} >= {CREATED}, bigint(floor(1000 * {seconds_between(CREATED, COMMITTED)})), NULL)"
    histogram_df = (
        latest(
            transactions,
            "txntype",
            CREATED,
            COMMITTED,
            where=f"{SETTLED} AND {CREATED} IS NOT NULL",
        )
        .selectExpr(
            "*",
            f"weekday(date({CREATED})) + 1 AS weekday",
            f"hour({CREATED}) AS hour",
            f"{delay_ms} AS delay",
        )
        .groupBy(*group_cols, "delay")
        .agg(
            count("*").alias("transactions"),
            expr(f"count_if({COMMITTED} IS NULL) AS uncommitted"),
            expr(f"count_if({COMMITTED} < {CREATED}) AS backwards"),
            expr(f"count_if(date({COMMITTED}) > date({CREATED})) AS later_day"),
        )
    )
    return (
        with_cumulative_counts(histogram_df, group_cols, "delay", "transactions")
        .groupBy(*group_cols)
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("uncommitted").alias("uncommitted"),
            F.sum("backwards").alias("backwards"),
            quantile("delay", 50).alias("p50_ms"),
            quantile("delay", 95).alias("p95_ms"),
            F.sum("later_day").alias("later_day"),
        )
    )


def interchange_net_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the daily interchange owed to and by the payment network."""
    return compute_interchange_position(
        Sources.from_folder(spark, source_dir).transactions
    )


def tariff_what_if(
    spark: SparkSession, source_dir: str, factors: Sequence[Decimal] = TARIFF_FACTORS
) -> DataFrame:
    """Reprice historical transactions under scaled network tariffs."""
    return simulate_tariff_costs(Sources.from_folder(spark, source_dir), factors)


def commit_delay_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the creation-to-commit latency of settled transactions."""
    return compute_commit_latency(Sources.from_folder(spark, source_dir).transactions)
