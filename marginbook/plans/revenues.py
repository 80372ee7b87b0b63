"""Pricing rules for the provider's revenue from settled transactions."""

from dataclasses import replace

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marginbook.functions.transactions import (
    BANK_PAYMENT,
    BILL_OR_TOP_UP,
    BUSINESS_DEPOSIT,
    CREDIT,
    OFF_US,
    PAYROLL_DEPOSIT,
    TRANSFER_SENT,
    of_type,
)
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.plans.rules import Book, PricingRule
from marginbook.plans.terms import bank_fees, disbursement_fees
from marginbook.sources.catalog import Sources

# A null flag does not count as "not reversed".
_NOT_REVERSED = "NOT isreversedflag"
_DEPOSIT_FEES = "(zeroifnull(employeefees) + zeroifnull(fees))"

# Every payment is credited with the full batch fee; see the batch fee allocation for a pro rata split.
BANK_PAYMENTS = PricingRule(
    applies=f"{BANK_PAYMENT} AND {_NOT_REVERSED}",
    feed=bank_fees,
    fees=("platformfees", "vat", "fees"),
    items={
        "bank_vat": "zeroifnull(vat)",
        "total_vat": "zeroifnull(vat)",
        "bank_fees": "zeroifnull(platformfees)",
    },
    before_vat="zeroifnull(fees)",
    after_vat="zeroifnull(fees) * ifnull(vat, 1)",
)

# The two VAT factors are summed, so fees double when both are null; the VAT factor audit reports these cases.
SME_DEPOSITS = PricingRule(
    applies=BUSINESS_DEPOSIT,
    feed=disbursement_fees,
    fees=("employeefees", "fees", "employeefeesvat", "transactionfeesvat"),
    items={
        "employee_vat": "zeroifnull(employeefeesvat)",
        "transaction_vat": "zeroifnull(transactionfeesvat)",
        "total_vat": "zeroifnull(employeefeesvat) + zeroifnull(transactionfeesvat)",
        "employee_fees": "zeroifnull(employeefees)",
        "transaction_fees": "zeroifnull(fees)",
    },
    before_vat=_DEPOSIT_FEES,
    after_vat=f"{_DEPOSIT_FEES} * (ifnull(employeefeesvat, 1) + ifnull(transactionfeesvat, 1))",
)

# Same pricing as SME deposits, but null fees stay null in the line items.
PAYROLL_DEPOSITS = replace(
    SME_DEPOSITS,
    applies=PAYROLL_DEPOSIT,
    items={
        **SME_DEPOSITS.items,
        "employee_fees": "employeefees",
        "transaction_fees": "fees",
    },
)

INTERCHANGE = (
    PricingRule(
        applies=TRANSFER_SENT,
        before_vat=f"IF({CREDIT} AND {OFF_US}, interchange_amount, 0)",
    ),
    PricingRule(
        applies=of_type(
            "ATM_CASH_OUT",
            "ATM_CASH_IN",
            "ATM_CASH_OUT_REVERSAL",
            "ATM_CASH_IN_REVERSAL",
        ),
        before_vat=f"IF({CREDIT} AND hasservicefees, interchange_amount + service_fees, zeroifnull(service_fees))",
    ),
)

DIRECT_FEES = (
    PricingRule(
        f"{of_type('SEND_SME_SUBSCRIPTION_PAYMENT')} AND {_NOT_REVERSED}",
        before_vat="zeroifnull(txn_amount)",
    ),
    PricingRule(BILL_OR_TOP_UP, before_vat="service_fees"),
    PricingRule(of_type("CREATE_VCN_FEES"), before_vat="txn_amount"),
    PricingRule(
        of_type("SEND_REDEEM_SME_INADVANCE_DEPOSIT"),
        before_vat="IF(hasservicefees, service_fees, 0)",
    ),
)

REVENUES = Book(
    measure="revenue",
    rules=(BANK_PAYMENTS, SME_DEPOSITS, PAYROLL_DEPOSITS, *INTERCHANGE, *DIRECT_FEES),
    items=(
        "employee_vat",
        "transaction_vat",
        "bank_vat",
        "total_vat",
        "employee_fees",
        "transaction_fees",
        "bank_fees",
    ),
)


def revenue_bank_payments(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Return revenue lines for non-reversed bank payments, each credited with its full batch fee."""
    return REVENUES.only(BANK_PAYMENTS).lines(
        Sources.from_folder(spark, source_dir), clock
    )


def revenue_disbursements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return employee and transaction fee revenue for business and payroll deposits."""
    return REVENUES.only(SME_DEPOSITS, PAYROLL_DEPOSITS).lines(
        Sources.from_folder(spark, source_dir)
    )


def revenue_interchange(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return interchange and service fee revenue for outgoing transfers and ATM transactions."""
    return REVENUES.only(*INTERCHANGE).lines(Sources.from_folder(spark, source_dir))


def revenue_direct_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue that needs no lookup: subscriptions, bills, top-ups, virtual cards and salary advances."""
    return REVENUES.only(*DIRECT_FEES).lines(Sources.from_folder(spark, source_dir))


def revenue_book(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Return the lines for all revenue rules, including line items omitted from the fact table."""
    return REVENUES.lines(Sources.from_folder(spark, source_dir), clock)
