"""Streaming revenue: hourly totals for rules that depend only on the transaction, and bank payment revenue lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marginbook.functions.money import LINE_TOTAL
from marginbook.functions.times import truncate_to_hour
from marginbook.functions.transactions import CREATED, SETTLED
from marginbook.operators.joins import filter_by_keys
from marginbook.operators.unions import union_by_name
from marginbook.plans.revenues import BANK_PAYMENTS, DIRECT_FEES, INTERCHANGE, REVENUES
from marginbook.plans.rules import DELIVERY_COLUMNS, PricingRule, priced_line_expr
from marginbook.plans.terms import filter_sources_to_batch
from marginbook.scratch import materialize
from marginbook.sources.catalog import TRANSACTIONS, Sources
from marginbook.storage.table import Snapshot
from marginbook.storage.totals import Totals
from marginbook.streaming.replay import replay
from marginbook.streaming.runner import (
    Landing,
    StreamJob,
    build_incremental_job,
    keep_latest,
    open_result_table,
)

_LINKS = "bankpaymenttransactions"
_BATCHES = "bankpayments"
BANK_TABLES = (TRANSACTIONS, _LINKS, _BATCHES)

_HOURLY = Totals(
    keys=("hour_start", "txntype"),
    count="transactions",
    sums={
        "revenue": ("line.before_vat", LINE_TOTAL),
        "late_transactions": (
            "int(loaddate > hour_start + INTERVAL 24 HOURS)",
            "bigint",
        ),
    },
    where="line IS NOT NULL AND hour_start IS NOT NULL",
)


def hourly_revenue_job(landing: Landing, store: str) -> StreamJob:
    """Build a job that aggregates revenue by creation hour and type. Corrections retract the superseded amounts."""
    line_expr = priced_line_expr((*INTERCHANGE, *DIRECT_FEES), PricingRule.totals)
    priced_df = landing.stream().selectExpr(
        "id",
        "loaddate",
        "txntype",
        f"{truncate_to_hour(CREATED)} AS hour_start",
        f"IF({SETTLED}, {line_expr}, NULL) AS line",
    )
    return build_incremental_job(priced_df, store, keep_latest, _HOURLY.apply)


def bank_revenue_job(landing: Landing, store: str) -> StreamJob:
    """Build a job that maintains bank payment revenue lines, regardless of arrival order across its three streams.

    A payment is priced on arrival (at zero if its fees are not yet known) and repriced whenever a record arrives for
    it or its payment batch. The three streams are unioned into one query so that they share a checkpoint.
    """
    payments_df = landing.stream().filter(f"{SETTLED} AND {BANK_PAYMENTS.applies}")
    streams = {
        TRANSACTIONS: payments_df.select(
            *DELIVERY_COLUMNS, "transactionstatus", "isreversedflag"
        ),
        _LINKS: landing.stream(_LINKS),
        _BATCHES: landing.stream(_BATCHES),
    }
    combined_df = union_by_name(
        *(df.withColumn("source", lit(table)) for table, df in streams.items())
    )

    def split_by_source(df: DataFrame) -> Sources:
        return Sources(
            landing.spark,
            lambda table: df.filter(f"source = '{table}'").select(
                *streams[table].columns
            ),
        )

    def update_revenue_lines(result: Snapshot, change: Snapshot) -> Snapshot:
        added = split_by_source(change.added())
        state = split_by_source(change.rows())
        links_df = added[_LINKS].union(
            filter_by_keys(
                state[_LINKS], added[_BATCHES].select("bankpaymentid").dropna()
            )
        )
        affected_keys_df = links_df.selectExpr(
            "originaltransactionid AS txndetailsid"
        ).dropna()
        affected_df = materialize(
            added.transactions.union(
                filter_by_keys(state.transactions, affected_keys_df)
            )
        )
        return result.replace_keys(
            REVENUES.only(BANK_PAYMENTS).lines(
                filter_sources_to_batch(affected_df, state)
            ),
            ["id", "loaddate"],
        )

    return build_incremental_job(
        combined_df, store, Snapshot.append, update_revenue_lines
    )


def stream_hourly_fee_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all transactions through the hourly revenue job and return the totals."""
    return open_result_table(
        spark, replay(spark, source_dir, hourly_revenue_job)
    ).rows()


def stream_bank_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the transactions and both bank feeds as three streams and return the revenue lines."""
    return open_result_table(
        spark, replay(spark, source_dir, bank_revenue_job, BANK_TABLES)
    ).rows()
