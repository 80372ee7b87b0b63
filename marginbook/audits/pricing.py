"""Audits of the cost and revenue rules: coverage gaps and the rates actually applied."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count, expr, lit, sha2

from marginbook.functions.money import CENTS_TOTAL, LINE_TOTAL, total
from marginbook.functions.transactions import CREATED, CREATED_MONTH, SETTLED
from marginbook.operators.joins import broadcast_if_small, null_safe_join
from marginbook.operators.latest import latest
from marginbook.operators.ordered import top_n_per_group
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.plans.fact import BOOKS
from marginbook.plans.rules import compute_line_totals
from marginbook.plans.terms import processing_rate
from marginbook.sources.catalog import Sources


def rate_coverage(sources: Sources, clock: datetime = REPORTING_CLOCK) -> DataFrame:
    """Count settled transactions with missing or overlapping processing rates and sum unbooked prices, by type and day.

    When rates overlap, the price comes from the one with the latest start.
    """
    rates = sources["txn_proc_cost_table"].distinct()
    eligible_txns = latest(
        sources.transactions, "txntype", CREATED, where=SETTLED
    ).join(
        broadcast_if_small(rates.selectExpr("transactiontype AS txntype")),
        "txntype",
        "left_semi",
    )
    return (
        processing_rate(eligible_txns, sources.having(txn_proc_cost_table=rates), clock)
        .groupBy("id", "txntype", expr(f"date({CREATED}) AS day"))
        .agg(
            count("createdat").alias("rates"),
            expr("max(struct(createdat, price)).price AS price"),
        )
        .groupBy("txntype", "day")
        .agg(
            count("*").alias("transactions"),
            expr("count_if(rates = 0) AS uncovered"),
            expr("count_if(rates > 1) AS overlapped"),
            total("price", LINE_TOTAL).alias("unbooked_price"),
        )
    )


def rule_coverage(sources: Sources, clock: datetime = REPORTING_CLOCK) -> DataFrame:
    """Count settled transactions with no book line or with a null line total, by type and domain.

    The fact table reports both cases as zero.
    """
    measures = [book.measure for book in BOOKS]
    has_null_total = "before_vat IS NULL OR after_vat IS NULL"
    booked = (
        compute_line_totals(BOOKS, sources, clock)
        .groupBy("id", "loaddate")
        .agg(
            *(
                expr(
                    f"max(IF(book = '{name}', {has_null_total}, NULL)) AS unknown_{name}"
                )
                for name in measures
            )
        )
    )
    settled = latest(
        sources.transactions,
        "loaddate",
        "txntype",
        "transactiondomain",
        "txn_amount",
        where=SETTLED,
    )
    gap_conditions = {
        gap: condition
        for name in measures
        for gap, condition in (
            (f"no_{name}", f"unknown_{name} IS NULL"),
            (f"null_{name}", f"unknown_{name}"),
        )
    }
    coverage = (
        null_safe_join(settled, booked, ["id", "loaddate"], "left")
        .groupBy("txntype", "transactiondomain")
        .agg(
            count("*").alias("transactions"),
            total("txn_amount").alias("amount"),
            *(
                expr(f"count_if({condition}) AS {gap}")
                for gap, condition in gap_conditions.items()
            ),
        )
    )
    tariffs = (
        sources["network_cost"]
        .distinct()
        .withColumnRenamed("transactiontype", "txntype")
    )
    join_keys = ["txntype", "transactiondomain"]
    return coverage.join(
        tariffs.groupBy(*join_keys).count(), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "transactions",
        "amount",
        "zeroifnull(count) AS tariffs",
        *gap_conditions,
    )


def vat_factors(sources: Sources, clock: datetime = REPORTING_CLOCK) -> DataFrame:
    """Aggregate book lines by book, type and effective VAT factor (total after VAT / total before VAT)."""
    factor_expr = f"CAST(try_divide(after_vat, before_vat) AS {CENTS_TOTAL}) AS factor"
    return (
        compute_line_totals(BOOKS, sources, clock, "txntype")
        .groupBy("book", "txntype", expr(factor_expr))
        .agg(
            count("*").alias("book_rows"),
            total("before_vat", LINE_TOTAL).alias("before_vat"),
            total("after_vat", LINE_TOTAL).alias("after_vat"),
        )
    )


def stratified_sample(transactions: DataFrame, size: int, seed: str) -> DataFrame:
    """Sample up to ``size`` settled transactions per type and month, with a ``weight`` that scales to the stratum size.

    Rows are ranked by ``ticket``, a SHA-256 hash of ``seed`` and the transaction id, and the lowest are selected. The
    same seed therefore gives the same sample on any copy of the data, so an auditor can reproduce it.
    """
    strata_cols = ["txntype", "month"]
    settled = latest(
        transactions,
        "txntype",
        f"{CREATED_MONTH} AS month",
        "txn_amount",
        "service_fees",
        where=SETTLED,
    )
    hashed = settled.withColumn("ticket", sha2(concat(lit(seed), "id"), 256))
    sizes = settled.groupBy(*strata_cols).agg(count("*").alias("stratum_size"))
    return null_safe_join(
        top_n_per_group(hashed, strata_cols, ["ticket"], size, "position"),
        sizes,
        strata_cols,
    ).selectExpr(
        "id",
        *strata_cols,
        "ticket",
        "txn_amount",
        "service_fees",
        "stratum_size",
        f"stratum_size / least(stratum_size, {size:d}) AS weight",
    )


def audit_rate_coverage(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Report gaps and overlaps in processing rates by day."""
    return rate_coverage(Sources.from_folder(spark, source_dir), clock)


def audit_rule_coverage(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Report settled transactions that match no rule or cannot be priced."""
    return rule_coverage(Sources.from_folder(spark, source_dir), clock)


def audit_vat_factors(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Report the applied VAT factors to expose doubled defaults, rates stored as factors and costs without VAT."""
    return vat_factors(Sources.from_folder(spark, source_dir), clock)


def audit_sample_by_type(
    spark: SparkSession, source_dir: str, size: int = 25, seed: str = "audit-2024:"
) -> DataFrame:
    """Return a deterministic sample of settled transactions for manual fee audits."""
    return stratified_sample(
        Sources.from_folder(spark, source_dir).transactions, size, seed
    )
