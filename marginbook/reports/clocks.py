"""Sensitivity of costs and profit to the run clock, which is the end timestamp for open-ended processing rates."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from marginbook.functions.money import total
from marginbook.functions.times import local_time
from marginbook.functions.transactions import BANK_PAYMENT, CREATED_MONTH, SETTLED
from marginbook.loads.fact_load import find_siblings
from marginbook.operators.joins import filter_by_keys
from marginbook.operators.unions import union_by_name
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.plans.costs import COSTS
from marginbook.plans.fact import BOOKS, build_fact
from marginbook.plans.terms import filter_sources_to_batch, processing_rate
from marginbook.reports.attributes import with_transaction
from marginbook.scratch import materialize
from marginbook.sources.catalog import Sources

RUN_CLOCKS = (datetime(2024, 5, 25), datetime(2024, 6, 15), datetime(2025, 1, 1))

_PROCESSING_RATE_RULES = tuple(
    rule for book in BOOKS for rule in book.rules if processing_rate in rule.lookups
)


def _aggregate_by_month_and_type(df: DataFrame, sources: Sources) -> DataFrame:
    enriched_df = with_transaction(df, sources, f"{CREATED_MONTH} AS month", "txntype")
    sum_exprs = (
        F.sum(name).alias(name)
        for name in df.columns
        if name not in ("txn_key", "run_clock")
    )
    return materialize(
        enriched_df.groupBy("run_clock", "month", "txntype").agg(*sum_exprs)
    )


def _get_cost_rows(sources: Sources, clock: datetime, rated: bool) -> DataFrame:
    book = replace(
        COSTS,
        rules=tuple(
            rule for rule in COSTS.rules if (rule in _PROCESSING_RATE_RULES) == rated
        ),
    )
    return book.lines(sources, clock).selectExpr("id AS txn_key", "1 AS cost_rows")


def _filter_rate_dependent_transactions(transactions: DataFrame) -> DataFrame:
    """Return all deliveries of transactions that share a details ID with a line that uses a processing rate."""
    uses_processing_rate = " OR ".join(
        f"({rule.applies})" for rule in _PROCESSING_RATE_RULES
    )
    siblings = find_siblings(
        transactions.filter(f"{SETTLED} AND ({uses_processing_rate})"), transactions
    )
    return materialize(filter_by_keys(transactions, siblings.select("id")))


def compute_profit_by_clock(
    sources: Sources,
    clocks: Sequence[datetime],
    baseline_clock: datetime = REPORTING_CLOCK,
) -> DataFrame:
    """Aggregate cost line counts, unrated payments, profit and change from baseline by clock, month and type.

    The clock affects only processing rates, so rate-dependent transactions are priced per clock and the rest once.
    """
    affected_transactions = _filter_rate_dependent_transactions(sources.transactions)
    pricing_sources = filter_sources_to_batch(
        materialize(
            find_siblings(affected_transactions, sources.transactions.filter(SETTLED))
        ),
        sources,
    )

    def compute_metrics_at(clock: datetime) -> DataFrame:
        payments = processing_rate(
            sources.transactions.filter(f"{SETTLED} AND {BANK_PAYMENT}"), sources, clock
        )
        return union_by_name(
            _get_cost_rows(sources, clock, rated=True),
            payments.filter("transactiontype IS NULL")
            .selectExpr("id AS txn_key", "1 AS unrated")
            .distinct(),
            build_fact(pricing_sources, clock, affected_transactions).selectExpr(
                "txn_key", "total_profit AS profit"
            ),
        ).withColumn("run_clock", expr(local_time(clock)))

    clock_independent_metrics = union_by_name(
        _get_cost_rows(sources, baseline_clock, rated=False),
        build_fact(sources, baseline_clock).selectExpr(
            "txn_key", "total_profit AS usual", "total_profit AS profit"
        ),
        build_fact(pricing_sources, baseline_clock, affected_transactions).selectExpr(
            "txn_key", "-total_profit AS profit"
        ),
    )
    clocks = list(dict.fromkeys(clocks))
    aggregated_df = _aggregate_by_month_and_type(
        union_by_name(clock_independent_metrics, *map(compute_metrics_at, clocks)),
        sources,
    )
    per_clock_dfs = (
        aggregated_df.filter(f"run_clock IS NULL OR run_clock = {clock}").withColumn(
            "run_clock", expr(clock)
        )
        for clock in map(local_time, clocks)
    )
    return (
        union_by_name(*per_clock_dfs)
        .groupBy("run_clock", "month", "txntype")
        .agg(
            total("cost_rows", "bigint").alias("cost_rows"),
            total("unrated", "bigint").alias("unrated"),
            total("profit").alias("profit"),
            total("zeroifnull(profit) - zeroifnull(usual)").alias("change"),
        )
    )


def profit_at_run_clock(
    spark: SparkSession,
    source_dir: str,
    clocks: Sequence[datetime] = RUN_CLOCKS,
    clock: datetime = REPORTING_CLOCK,
) -> DataFrame:
    """Simulate costs and profit at several run clocks without running a load."""
    return compute_profit_by_clock(
        Sources.from_folder(spark, source_dir), clocks, clock
    )
