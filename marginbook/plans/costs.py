"""Pricing rules for the provider's costs on settled transactions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marginbook.functions.transactions import (
    BANK_PAYMENT,
    BILL_OR_TOP_UP,
    BUSINESS_DEPOSIT,
    DEBIT,
    OFF_US,
    of_type,
)
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.plans.rules import Book, PricingRule
from marginbook.plans.terms import (
    bank_fees,
    disbursement_fees,
    network_tariff,
    processing_rate,
)
from marginbook.sources.catalog import Sources

# The network bills whole cents, and adds VAT to the tariff before rounding it.
_TARIFF = "round(tariff, 2)"
_TAXED_TARIFF = "round(tariff * tariff_vat, 2)"
_TARIFF_ITEMS = {
    "network_fee": "tariff",
    "fees_before_vat": _TARIFF,
    "fees_after_vat": _TAXED_TARIFF,
}

_INTERCHANGE = "round(interchange_amount, 2)"
_PROCESSOR_FEE = "zeroifnull(processorfees)"
_DISCOUNTS = "zeroifnull(employeefeesdiscount) + zeroifnull(transactionfeesdiscount)"

# VAT is booked only when the provider also owes interchange.
NETWORK_FEES = PricingRule(
    applies=of_type(
        "RECEIVE_P2P",
        "ATM_CASH_OUT",
        "ATM_CASH_IN",
        "RECEIVE_AGENT_CASH_IN",
        "RECEIVE_DEPOSIT",
        "RECEIVE_EXPAYNET",
    ),
    lookups=(network_tariff,),
    requires="has_tariff",
    items=_TARIFF_ITEMS,
    before_vat=f"{_TARIFF} + IF({DEBIT}, {_INTERCHANGE}, 0)",
    after_vat=f"IF({DEBIT}, {_TAXED_TARIFF} + {_INTERCHANGE}, {_TARIFF})",
)

BILL_SHARE = PricingRule(
    applies=BILL_OR_TOP_UP, before_vat=f"IF({OFF_US}, 0.5 * service_fees, 0)"
)

# The processing rate is reported on the cost line, but its price is excluded from the cost.
BANK_PAYMENTS = PricingRule(
    applies=BANK_PAYMENT,
    lookups=(processing_rate,),
    feed=bank_fees,
    fees=("processorfees", "discount"),
    items={
        "processor_fee": _PROCESSOR_FEE,
        "fees_before_vat": _PROCESSOR_FEE,
        "fees_after_vat": _PROCESSOR_FEE,
        "discount": "zeroifnull(discount)",
        "entity": "entity",
        "protocol": "protocol",
        "price": "price",
    },
    before_vat=f"{_PROCESSOR_FEE} + zeroifnull(discount)",
)

# Lines with no matching tariff are kept with a null cost.
SME_DEPOSITS = PricingRule(
    applies=BUSINESS_DEPOSIT,
    lookups=(network_tariff,),
    feed=disbursement_fees,
    fees=("employeefeesdiscount", "transactionfeesdiscount"),
    items={
        **_TARIFF_ITEMS,
        "employee_discount": "zeroifnull(employeefeesdiscount)",
        "transaction_discount": "zeroifnull(transactionfeesdiscount)",
        "discount": "zeroifnull(employeefeesdiscount + transactionfeesdiscount)",
        "price": "NULL",
    },
    before_vat=f"{_TARIFF} + {_DISCOUNTS}",
    after_vat=f"{_TAXED_TARIFF} + {_DISCOUNTS}",
)

COSTS = Book(
    measure="cost",
    rules=(NETWORK_FEES, BILL_SHARE, BANK_PAYMENTS, SME_DEPOSITS),
    items=(
        "network_fee",
        "processor_fee",
        "fees_before_vat",
        "fees_after_vat",
        "employee_discount",
        "transaction_discount",
        "discount",
        "entity",
        "protocol",
        "price",
    ),
    labels=("entity", "protocol"),
)


def cost_network_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute costs for incoming and ATM transactions: the network tariff plus any interchange the provider owes."""
    return COSTS.only(NETWORK_FEES).lines(Sources.from_folder(spark, source_dir))


def cost_bill_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute costs for bill payments and top-ups: half of the service fee on off-us transactions."""
    return COSTS.only(BILL_SHARE).lines(Sources.from_folder(spark, source_dir))


def cost_bank_payments(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Compute costs for bank payments, including reversed ones: the processor fee plus the batch discount."""
    return COSTS.only(BANK_PAYMENTS).lines(
        Sources.from_folder(spark, source_dir), clock
    )


def cost_sme_deposits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute costs for business-to-employee deposits: the network tariff plus the discounts granted."""
    return (
        COSTS.only(SME_DEPOSITS)
        .lines(Sources.from_folder(spark, source_dir))
        .drop("price")
    )


def cost_book(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Compute the lines for all cost rules, including the itemised columns omitted from the fact table."""
    return COSTS.lines(Sources.from_folder(spark, source_dir), clock)
