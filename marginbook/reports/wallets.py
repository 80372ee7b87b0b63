"""Wallet profit reports. Rows are aggregated by wallet and period before windowing to avoid skew from hot wallets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, desc, expr, first, lag, unix_date

from marginbook.functions.money import CENTS_TOTAL, total
from marginbook.operators.ordered import with_running_sums
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.plans.fact import build_fact
from marginbook.reports.attributes import with_calendar, with_wallet
from marginbook.sources.catalog import Sources


def _aggregate_wallet_profit(
    period_col: str, fact: DataFrame, sources: Sources
) -> DataFrame:
    enriched_df = with_calendar(with_wallet(fact, sources), sources, how="inner")
    return enriched_df.groupBy("walletid", period_col).agg(
        total("total_profit").alias("profit")
    )


def profit_concentration(fact: DataFrame, sources: Sources) -> DataFrame:
    """Rank all wallets by descending profit, with cumulative profit and decile."""
    profits = (
        with_wallet(fact, sources)
        .groupBy("walletid")
        .agg(total("total_profit").alias("profit"))
    )
    ranked = with_running_sums(
        profits,
        [],
        [desc("profit"), "walletid"],
        {"position": "1", "cumulative": "profit"},
    )
    return ranked.selectExpr(
        "walletid",
        "profit",
        "position",
        f"CAST(cumulative AS {CENTS_TOTAL}) AS cumulative_profit",
        "int(1 + 10 * (position - 1) DIV position_total) AS decile",
    )


def rolling_profit(fact: DataFrame, sources: Sources) -> DataFrame:
    """Compute each wallet's rolling 30-day profit and active-day count for every day it has transactions."""
    wallet_window = Window.partitionBy("walletid").orderBy(unix_date("day"))
    rolling_window = wallet_window.rangeBetween(-29, Window.currentRow)
    return _aggregate_wallet_profit("day", fact, sources).withColumns(
        {
            "profit_30d": F.sum("profit").over(rolling_window).cast(CENTS_TOTAL),
            "active_days_30d": count("*").over(rolling_window).cast("int"),
            "days_since_previous": datediff("day", lag("day").over(wallet_window)),
        }
    )


def cohort_profit(fact: DataFrame, sources: Sources) -> DataFrame:
    """Aggregate active wallets and profit by cohort (month of first transaction) and age in months."""
    cohort_window = Window.partitionBy("cohort").orderBy("age")
    return (
        _aggregate_wallet_profit("month", fact, sources)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("walletid")))
        .groupBy(
            "cohort",
            expr(
                "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS age"
            ),
        )
        .agg(count("*").alias("active_wallets"), total("profit").alias("profit"))
        .select(
            "cohort",
            "age",
            first("active_wallets").over(cohort_window).alias("cohort_wallets"),
            "active_wallets",
            "profit",
            F.sum("profit")
            .over(cohort_window)
            .cast(CENTS_TOTAL)
            .alias("cumulative_profit"),
        )
    )


def wallet_profit_concentration(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Report profit concentration across wallets, including loss-making wallets."""
    sources = Sources.from_folder(spark, source_dir)
    return profit_concentration(build_fact(sources, clock), sources)


def wallet_rolling_profit(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Report the rolling 30-day profit and activity of each wallet."""
    sources = Sources.from_folder(spark, source_dir)
    return rolling_profit(build_fact(sources, clock), sources)


def wallet_cohort_profit(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Report retention and cumulative profit for monthly wallet cohorts."""
    sources = Sources.from_folder(spark, source_dir)
    return cohort_profit(build_fact(sources, clock), sources)
