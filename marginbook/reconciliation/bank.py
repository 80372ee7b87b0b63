"""Reconcile bank payments against the payment and batch feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from marginbook.functions.money import CENTS, parse_fee, total
from marginbook.functions.transactions import BANK_PAYMENT, SETTLED
from marginbook.operators.joins import null_safe_join
from marginbook.operators.latest import latest
from marginbook.operators.ordered import with_running_sums
from marginbook.scratch import materialize
from marginbook.sources.catalog import Sources

_COUNTS = ("transactions", "settled", "feed_rows", "batch_rows")

_OUTCOME = """
    CASE WHEN transactions = 0 THEN 'no_transaction'
         WHEN settled = 0 THEN 'not_settled'
         WHEN feed_rows = 0 THEN 'no_feed'
         WHEN feed_rows > 1 THEN 'conflicting_feed'
         WHEN batch_rows = 0 THEN 'no_batch'
         WHEN batch_rows > 1 THEN 'conflicting_batch'
         ELSE 'matched' END"""


def reconcile_payments(sources: Sources) -> DataFrame:
    """Return record counts and the first failed check for each details ID in the bank payments or payment feed."""
    payments = latest(
        sources.transactions,
        "txndetailsid AS details_id",
        f"int({SETTLED}) AS settled",
        where=BANK_PAYMENT,
    ).selectExpr("details_id", "1 AS transactions", "settled")
    feed_counts = (
        sources["bankpaymenttransactions"]
        .distinct()
        .groupBy(col("originaltransactionid").alias("details_id"), "bankpaymentid")
        .agg(count("*").alias("feed_rows"))
    )
    batches = sources["bankpayments"].filter("bankpaymentid IS NOT NULL").distinct()
    batch_counts = batches.groupBy("bankpaymentid").agg(count("*").alias("batch_rows"))
    return (
        payments.unionByName(
            null_safe_join(feed_counts, batch_counts, ["bankpaymentid"], "left"),
            allowMissingColumns=True,
        )
        .filter("details_id IS NOT NULL")
        .groupBy("details_id")
        .agg(*(total(name, "bigint").alias(name) for name in _COUNTS))
        .withColumn("outcome", expr(_OUTCOME))
    )


def allocate_batch_fees(sources: Sources) -> DataFrame:
    """Allocate each batch fee to its payments pro rata by amount, so the allocations sum exactly to the fee.

    Uses the largest remainder method in integer cents: shares are rounded down, then leftover cents are distributed.
    """
    payments = latest(
        sources.transactions,
        "txndetailsid AS originaltransactionid",
        "CAST(100 * txn_amount AS decimal(14,0)) AS cents",
        where=f"{SETTLED} AND {BANK_PAYMENT} AND NOT isreversedflag AND txn_amount > 0",
    )
    payment_batch_links = (
        sources["bankpaymenttransactions"]
        .select("originaltransactionid", "bankpaymentid")
        .dropna()
        .distinct()
    )
    fees = (
        sources["bankpayments"]
        .groupBy("bankpaymentid")
        .agg(expr(f"max({parse_fee('fees')}) AS fee"))
        .filter("fee >= 0")
        .selectExpr(
            "bankpaymentid",
            f"CAST(100 * CAST(fee AS {CENTS}) AS decimal(18,0)) AS fee_cents",
        )
    )
    batch_keys = ["bankpaymentid"]
    batch_payments = null_safe_join(
        payments.join(payment_batch_links, "originaltransactionid"), fees, batch_keys
    )
    batch_payments = materialize(batch_payments.drop("originaltransactionid"))
    batch_volumes = batch_payments.groupBy(*batch_keys).agg(
        F.sum("cents").alias("volume")
    )
    shares = null_safe_join(batch_payments, batch_volumes, batch_keys).selectExpr(
        *batch_keys,
        "id",
        "fee_cents",
        "fee_cents * cents DIV volume AS share",
        "fee_cents * cents % volume AS remainder",
    )
    ranked_shares = with_running_sums(
        shares, batch_keys, [desc("remainder"), "id"], {"place": "1", "given": "share"}
    )
    return ranked_shares.selectExpr(
        *batch_keys,
        "id",
        "place_total AS payments",
        f"CAST(fee_cents * 0.01 AS {CENTS}) AS batch_fee",
        f"CAST((share + int(place <= fee_cents - given_total)) * 0.01 AS {CENTS}) AS allocated_fee",
    )


def bank_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a two-way reconciliation of bank payments against the payment and batch feeds."""
    return reconcile_payments(Sources.from_folder(spark, source_dir))


def bank_batch_fee_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each payment's pro rata share of its batch fee. The revenue rule credits the full fee instead."""
    return allocate_batch_fees(Sources.from_folder(spark, source_dir))
