"""Reconcile business and payroll deposits against their fee records and subsequent withdrawals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from marginbook.functions.money import LINE_TOTAL, total
from marginbook.functions.times import truncate_to_month
from marginbook.functions.transactions import (
    CLIENT_ID,
    CREATED,
    CREATED_MONTH,
    DISBURSEMENT,
    PAYROLL_DEPOSIT,
    SETTLED,
    of_type,
)
from marginbook.operators.joins import null_safe_join
from marginbook.operators.latest import latest
from marginbook.operators.ordered import as_of_join
from marginbook.sources.catalog import Sources
from marginbook.sources.fee_feeds import FEE_COLUMNS, has_malformed_fees, parse_fees

CASH_OUT_HOURS = 72


def build_fee_statement(sources: Sources) -> DataFrame:
    """Aggregate billable fees and discounts by client and month.

    Deposits without a fee record count as ``missing``. Those with conflicting or malformed records count as
    ``disputed``. Neither group is billed.
    """
    fee_cols = FEE_COLUMNS["disbursementtransactions"]
    records = (
        sources["disbursementtransactions"]
        .filter("wallettransactionreference IS NOT NULL")
        .distinct()
    )
    charges = (
        parse_fees(records, fee_cols)
        .groupBy(col("wallettransactionreference").alias("transactionreference"))
        .agg(
            expr(f"count(*) > 1 OR any({has_malformed_fees(*fee_cols)}) AS disputed"),
            expr("max(zeroifnull(employeefees) + zeroifnull(fees)) AS fees"),
            expr(
                "max(zeroifnull(employeefeesdiscount) + zeroifnull(transactionfeesdiscount)) AS discounts"
            ),
        )
    )
    deposits = latest(
        sources.transactions,
        f"{CLIENT_ID} AS clientid",
        f"{CREATED_MONTH} AS month",
        "transactionreference",
        where=f"{SETTLED} AND {DISBURSEMENT}",
    )
    return (
        null_safe_join(deposits, charges, ["transactionreference"], "left")
        .groupBy("clientid", "month")
        .agg(
            count("*").alias("deposits"),
            expr("count_if(disputed IS NULL) AS missing"),
            count_if("disputed").alias("disputed"),
            total("IF(disputed, NULL, fees)", LINE_TOTAL).alias("fees"),
            total("IF(disputed, NULL, discounts)", LINE_TOTAL).alias("discounts"),
        )
    )


def attribute_payroll_withdrawals(
    transactions: DataFrame, window_hours: int = CASH_OUT_HOURS
) -> DataFrame:
    """Aggregate each client's monthly payroll and the ATM withdrawals made within ``window_hours`` of a deposit.

    Each withdrawal is attributed to the wallet's latest payroll deposit as of the withdrawal time.
    """
    is_withdrawal = f"{of_type('ATM_CASH_OUT')} AND isreversedflag IS NOT TRUE"
    wallet_transactions = latest(
        transactions,
        "walletdetailsid",
        f"{CREATED} AS time",
        f"{PAYROLL_DEPOSIT} AS is_payroll",
        f"IF({PAYROLL_DEPOSIT}, {CLIENT_ID}, NULL) AS clientid",
        "txn_amount",
        "service_fees",
        where=f"{SETTLED} AND ({PAYROLL_DEPOSIT} OR {is_withdrawal})",
    ).dropna(subset=["walletdetailsid", "time"])
    deposits = wallet_transactions.filter("is_payroll")
    deduplicated_deposits = deposits.groupBy("walletdetailsid", "time").agg(
        expr("min(struct(id, time, clientid)) AS deposit")
    )
    attributed_withdrawals = (
        as_of_join(
            wallet_transactions.filter("NOT is_payroll"),
            deduplicated_deposits,
            ["walletdetailsid"],
            "time",
            "id",
            "deposit",
        )
        .filter(f"time <= deposit.time + INTERVAL {window_hours:d} HOURS")
        .selectExpr(
            "deposit.clientid",
            "deposit.time",
            "deposit.id AS cashed",
            "txn_amount AS drawn",
            "service_fees",
        )
    )
    return (
        deposits.selectExpr("clientid", "time", "txn_amount AS paid")
        .unionByName(attributed_withdrawals, allowMissingColumns=True)
        .groupBy("clientid", expr(f"{truncate_to_month('time')} AS month"))
        .agg(
            expr("count_if(cashed IS NULL) AS deposits"),
            total("paid").alias("paid"),
            count_distinct("cashed").alias("cashed_deposits"),
            total("drawn").alias("withdrawn"),
            total("service_fees").alias("withdrawal_fees"),
        )
    )


def disbursement_fee_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each client's monthly fee statement for business and payroll deposits."""
    return build_fee_statement(Sources.from_folder(spark, source_dir))


def payroll_cash_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the amount of each client's payroll withdrawn at ATMs within three days, and the resulting fees."""
    return attribute_payroll_withdrawals(
        Sources.from_folder(spark, source_dir).transactions
    )
