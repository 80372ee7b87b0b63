"""Per-transaction margins and their difference from the profit reported in the fact table.

The fact table counts a margin again for every duplicate, redelivery, ambiguous dimension match and sibling line.
These reports count each margin once.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from marginbook.functions.money import CENTS, total
from marginbook.functions.transactions import CREATED_MONTH
from marginbook.operators.joins import null_safe_join
from marginbook.operators.latest import latest
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.plans.fact import BOOKS, build_fact
from marginbook.plans.rules import compute_line_totals
from marginbook.sources.catalog import Sources


def compute_transaction_margins(
    sources: Sources, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Return one row per transaction with the pre-VAT cost, revenue and margin of its latest delivery.

    If conflicting terms produce multiple lines, the transaction is flagged ``ambiguous`` and valued conservatively
    at its highest cost and lowest revenue. Null totals are treated as 0.
    """
    delivery_totals = (
        compute_line_totals(BOOKS, sources, clock)
        .groupBy("id", "loaddate")
        .agg(
            expr("max(IF(book = 'cost', zeroifnull(before_vat), NULL)) AS cost"),
            expr("min(IF(book = 'revenue', zeroifnull(before_vat), NULL)) AS revenue"),
            expr(
                "greatest(count_if(book = 'cost'), count_if(book = 'revenue')) > 1 AS ambiguous"
            ),
        )
    )
    latest_transactions = latest(
        sources.transactions, "loaddate", f"{CREATED_MONTH} AS month", "txntype"
    )
    return null_safe_join(
        latest_transactions, delivery_totals, ["id", "loaddate"], "left"
    ).selectExpr(
        "id",
        "month",
        "txntype",
        f"CAST(zeroifnull(cost) AS {CENTS}) AS cost",
        f"CAST(zeroifnull(revenue) AS {CENTS}) AS revenue",
        f"CAST(zeroifnull(revenue) - zeroifnull(cost) AS {CENTS}) AS margin",
        "ambiguous IS TRUE AS ambiguous",
    )


def profit_inflation(
    fact: DataFrame, sources: Sources, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Compare fact table profit with per-transaction margins by creation month and transaction type."""
    reported_profit = fact.groupBy(col("txn_key").alias("id")).agg(
        total("total_profit").alias("profit")
    )
    return (
        compute_transaction_margins(sources, clock)
        .join(reported_profit, "id", "left")
        .groupBy("month", "txntype")
        .agg(
            count("*").alias("transactions"),
            expr("count_if(zeroifnull(profit) != margin) AS misstated"),
            total("profit").alias("reported_profit"),
            total("margin").alias("own_margin"),
            total("zeroifnull(profit) - margin").alias("inflation"),
        )
    )


def transaction_own_margin(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Return each transaction's cost, revenue and margin without double counting."""
    return compute_transaction_margins(Sources.from_folder(spark, source_dir), clock)


def profit_inflation_monthly(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Return the portion of monthly reported profit caused by double-counted margins."""
    sources = Sources.from_folder(spark, source_dir)
    return profit_inflation(build_fact(sources, clock), sources, clock)
