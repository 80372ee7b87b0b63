"""Lookups that enrich transactions with commercial terms: tariffs, processing rates and fee records.

Each lookup is a left join: every transaction is preserved, and multiple matches fan out into multiple rows.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from marginbook.functions.times import local_time
from marginbook.functions.transactions import CREATED
from marginbook.operators.joins import (
    broadcast_if_small,
    salted_lookup_join,
    filter_by_keys,
)
from marginbook.operators.sizes import is_small
from marginbook.sources.catalog import TRANSACTIONS, Sources
from marginbook.sources.fee_feeds import FEE_COLUMNS, parse_fees

Lookup = Callable[[DataFrame, Sources, datetime], DataFrame]

# Maps each fee feed to (join key, parent table, parent column).
_FEED_KEYS = {
    "bankpaymenttransactions": ("originaltransactionid", TRANSACTIONS, "txndetailsid"),
    "bankpayments": ("bankpaymentid", "bankpaymenttransactions", "bankpaymentid"),
    "disbursementtransactions": (
        "wallettransactionreference",
        TRANSACTIONS,
        "transactionreference",
    ),
}


def network_tariff(
    transactions: DataFrame, sources: Sources, clock: datetime
) -> DataFrame:
    """Join payment network tariffs on transaction type and domain."""
    tariffs = sources["network_cost"].selectExpr(
        "transactiontype AS txntype",
        "transactiondomain",
        "amount AS tariff",
        "vat AS tariff_vat",
        "true AS has_tariff",
    )
    return transactions.join(
        broadcast_if_small(tariffs), ["txntype", "transactiondomain"], "left"
    )


def flag_multiple_tariffs(
    transactions: DataFrame, sources: Sources, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for transactions that match multiple tariffs in ``network_tariff``."""
    tariffs = sources["network_cost"]
    tariff_flags = tariffs.groupBy(
        col("transactiontype").alias("txntype"), "transactiondomain"
    )
    tariff_flags = tariff_flags.agg(expr(f"count(*) > 1 AS {flag_col}"))
    tariff_flags = broadcast(tariff_flags) if is_small(tariffs) else tariff_flags
    return transactions.join(tariff_flags, ["txntype", "transactiondomain"], "left")


def processing_rate(
    transactions: DataFrame, sources: Sources, clock: datetime
) -> DataFrame:
    """Join the processing rates effective at transaction creation. Open-ended rates are valid until ``clock``."""
    rates = sources["txn_proc_cost_table"].selectExpr(
        "transactiontype", "entity", "protocol", "price", "createdat", "endedat"
    )
    join_condition = f"txntype = transactiontype AND {CREATED} BETWEEN createdat AND coalesce(endedat, {local_time(clock)})"
    return transactions.join(broadcast_if_small(rates), expr(join_condition), "left")


def bank_fees(transactions: DataFrame, sources: Sources, clock: datetime) -> DataFrame:
    """Join payment-level and batch-level fees to bank payments.

    Fee records are deduplicated before each join so that redelivered records do not cause fan-out.
    """
    payment_fee_cols = FEE_COLUMNS["bankpaymenttransactions"]
    batch_fee_cols = FEE_COLUMNS["bankpayments"]
    payments = sources["bankpaymenttransactions"].selectExpr(
        "originaltransactionid", "bankpaymentid", *payment_fee_cols
    )
    batches = sources["bankpayments"].selectExpr("bankpaymentid", *batch_fee_cols)
    records = salted_lookup_join(
        payments, batches.distinct(), "bankpaymentid", salt="originaltransactionid"
    )
    fees = records.selectExpr(
        "originaltransactionid AS txndetailsid", *payment_fee_cols, *batch_fee_cols
    ).distinct()
    return parse_fees(
        salted_lookup_join(transactions, fees, "txndetailsid", salt="id"),
        payment_fee_cols + batch_fee_cols,
    )


def disbursement_fees(
    transactions: DataFrame, sources: Sources, clock: datetime
) -> DataFrame:
    """Join fees, VAT factors and discounts to business and payroll deposits."""
    fee_cols = FEE_COLUMNS["disbursementtransactions"]
    records = sources["disbursementtransactions"]
    fees = records.selectExpr(
        "wallettransactionreference AS transactionreference", *fee_cols
    ).distinct()
    return parse_fees(
        salted_lookup_join(transactions, fees, "transactionreference", salt="id"),
        fee_cols,
    )


def filter_sources_to_batch(transactions: DataFrame, sources: Sources) -> Sources:
    """Return sources restricted to the given transactions and the fee records they reference.

    Pricing a batch then shuffles only its own records. Each feed is filtered lazily on first access, unless it is
    small or has fewer records than there are keys to filter by.
    """

    def load_table(table: str) -> DataFrame:
        if table not in _FEED_KEYS or is_small(sources[table]):
            return sources[table]
        join_key, parent_table, parent_column = _FEED_KEYS[table]
        keys = (
            batch_sources[parent_table]
            .selectExpr(f"{parent_column} AS {join_key}")
            .dropna()
        )
        return (
            sources[table]
            if sources[table].count() < keys.count()
            else filter_by_keys(sources[table], keys)
        )

    batch_sources = Sources(sources.spark, load_table).having(
        **{TRANSACTIONS: transactions}
    )
    return batch_sources
