"""Revenue and profit reports for business clients and their employees."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, col, count_distinct, expr, lag, when

from marginbook.functions.money import CENTS_TOTAL, total
from marginbook.operators.ordered import rank_descending
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.plans.fact import build_fact
from marginbook.reports.attributes import with_calendar, with_client
from marginbook.sources.catalog import Sources


def client_profit(fact: DataFrame, sources: Sources) -> DataFrame:
    """Aggregate profit by client and creation month, with month-over-month change and rank within each month."""
    monthly_totals = (
        with_calendar(with_client(fact, sources, "clientid"), sources, how="inner")
        .groupBy("clientid", "month")
        .agg(
            count_distinct("txn_key").alias("transactions"),
            count_distinct("employee_key").alias("employees"),
            total("total_revenue_before_vat").alias("revenue"),
            total("total_profit").alias("profit"),
        )
    )
    client_window = Window.partitionBy("clientid").orderBy("month")
    is_consecutive_month = lag("month").over(client_window) == add_months("month", -1)
    profit_change = when(
        is_consecutive_month, col("profit") - lag("profit").over(client_window)
    ).cast(CENTS_TOTAL)
    return rank_descending(
        monthly_totals.withColumn("profit_change", profit_change),
        ["month"],
        "profit",
        "profit_rank",
    )


def employee_split(fact: DataFrame, sources: Sources) -> DataFrame:
    """Aggregate profit for employee and non-employee wallets by client industry."""
    industry_expr = "coalesce(nullif(lower(trim(industry)), ''), 'unknown') AS industry"
    return (
        with_client(fact, sources, industry_expr)
        .groupBy("industry", "is_employee")
        .agg(
            count_distinct("txn_key").alias("transactions"),
            count_distinct("wallet_key").alias("wallets"),
            count_distinct("client_key").alias("clients"),
            total("total_revenue_before_vat").alias("revenue"),
            total("total_profit").alias("profit"),
        )
        .withColumn("profit_per_wallet", expr("try_divide(double(profit), wallets)"))
    )


def client_profit_monthly(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Report monthly profit for each business client."""
    sources = Sources.from_folder(spark, source_dir)
    return client_profit(build_fact(sources, clock), sources)


def employee_profit_split(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Compare profit from employee and non-employee wallets by industry."""
    sources = Sources.from_folder(spark, source_dir)
    return employee_split(build_fact(sources, clock), sources)
