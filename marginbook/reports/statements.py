"""Profit and VAT statements by period, transaction type and partner."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, isnotnull, when

from marginbook.functions.money import CENTS_TOTAL, total
from marginbook.functions.transactions import CREATED_MONTH
from marginbook.operators.joins import broadcast_if_small, null_safe_join
from marginbook.operators.latest import latest
from marginbook.operators.ordered import top_n_per_group
from marginbook.operators.rollup import rollup_distinct
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.plans.fact import build_fact
from marginbook.reports.attributes import with_calendar, with_transaction
from marginbook.scratch import materialize
from marginbook.sources.catalog import Sources


def daily_profit(fact: DataFrame, sources: Sources) -> DataFrame:
    """Aggregate cost, revenue and profit by creation date, type and domain, with month-to-date profit."""
    txn_cols = ["txntype", "transactiondomain"]
    daily_df = (
        with_calendar(with_transaction(fact, sources, *txn_cols), sources)
        .groupBy("month", "day", *txn_cols)
        .agg(
            count_distinct("txn_key").alias("transactions"),
            total("total_cost_before_vat").alias("cost"),
            total("total_revenue_before_vat").alias("revenue"),
            total("total_profit").alias("profit"),
        )
    )
    mtd_profit = (
        F.sum("profit")
        .over(Window.partitionBy("month", *txn_cols).orderBy("day"))
        .cast(CENTS_TOTAL)
    )
    return daily_df.withColumn(
        "month_to_date_profit", when(isnotnull("day"), mtd_profit)
    ).drop("month")


def partner_rollup(fact: DataFrame, sources: Sources) -> DataFrame:
    """Roll up profit by partner, wallet tier and creation month. ``level`` is a row's number of grouping columns."""
    profiles_df = sources["profiles_dimension"].selectExpr(
        "id AS profile_key", "partnerid", "profilename"
    )
    return rollup_distinct(
        with_calendar(fact, sources).join(
            broadcast_if_small(profiles_df), "profile_key", "left"
        ),
        split=["partnerid", "profilename", "month"],
        distinct={"transactions": "txn_key", "wallets": "wallet_key"},
        sums={"revenue": "total_revenue_before_vat", "profit": "total_profit"},
    )


def vat_statement(fact: DataFrame, sources: Sources) -> DataFrame:
    """Aggregate VAT charged on revenue, VAT paid on costs and net VAT due by commit month and type."""
    vat_charged = "(total_revenue_after_vat - total_revenue_before_vat)"
    vat_paid = "(total_cost_after_vat - total_cost_before_vat)"
    return (
        with_calendar(
            with_transaction(fact, sources, "txntype"), sources, role="commit"
        )
        .groupBy("month", "txntype")
        .agg(
            total("total_revenue_before_vat").alias("revenue"),
            total("total_cost_before_vat").alias("cost"),
            total(vat_charged).alias("vat_charged"),
            total(vat_paid).alias("vat_paid"),
            (total(vat_charged) - total(vat_paid)).cast(CENTS_TOTAL).alias("vat_due"),
            expr(f"count_if({vat_charged} < 0 OR {vat_paid} < 0) AS negative_vat_rows"),
        )
    )


def worst_losses(fact: DataFrame, sources: Sources, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` transactions by loss per month and type, with each group's loss count and total."""
    keys = ["month", "txntype"]
    profits = fact.groupBy("txn_key").agg(total("total_profit").alias("profit"))
    txn_attrs = latest(
        sources.transactions, f"{CREATED_MONTH} AS month", "txntype", "walletdetailsid"
    )
    losses = materialize(
        profits.filter("profit < 0").join(
            txn_attrs.withColumnRenamed("id", "txn_key"), "txn_key"
        )
    )
    totals = losses.groupBy(*keys).agg(
        count("*").alias("losing_transactions"), total("profit").alias("total_loss")
    )
    top_losses = top_n_per_group(losses, keys, ["profit", "txn_key"], limit, "position")
    return null_safe_join(
        top_losses.select(*keys, "position", "txn_key", "walletdetailsid", "profit"),
        totals,
        keys,
    )


def profit_by_day_and_type(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Build the daily profit statement."""
    sources = Sources.from_folder(spark, source_dir)
    return daily_profit(build_fact(sources, clock), sources)


def profit_rollup_partner_profile(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Report profit by partner, wallet tier and month, with subtotals and a grand total."""
    sources = Sources.from_folder(spark, source_dir)
    return partner_rollup(build_fact(sources, clock), sources)


def vat_statement_monthly(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Build the monthly VAT statement."""
    sources = Sources.from_folder(spark, source_dir)
    return vat_statement(build_fact(sources, clock), sources)


def worst_loss_transactions(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Report the ten transactions with the largest losses per month and type."""
    sources = Sources.from_folder(spark, source_dir)
    return worst_losses(build_fact(sources, clock), sources)
