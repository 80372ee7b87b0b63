"""Test the cost and revenue rules against manually calculated amounts."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from marginbook.plans.costs import COSTS
from marginbook.plans.revenues import REVENUES
from marginbook.sources.catalog import Sources
from tests.support import (
    ADVISED,
    FAILED,
    OFF_US,
    ON_US,
    POSTED,
    kind,
    make_sources,
    make_rows,
    transaction,
)

PRICING_TABLES = {
    "network_cost": [
        (kind("RECEIVE_P2P"), ON_US, "0.125", "1.14"),
        (kind("RECEIVE_P2P"), ON_US, "0.125", "1.14"),
        (kind("RECEIVE_DEPOSIT"), ON_US, "1", "1.14"),
        (kind("RECEIVE_DEPOSIT"), ON_US, "2", "1.14"),
        (kind("SEND_SME_DEPOSIT"), ON_US, "0.5", "1.14"),
    ],
    "bankpaymenttransactions": [
        ("paid", "batch", "1.5", "9"),
        ("paid", "batch", "1.50", "9"),
        ("untaxed", "other"),
    ],
    "bankpayments": [("batch", " 0.25 ", "1.14", "1e1"), ("other", None, None, "4")],
    "disbursementtransactions": [
        ("full", "2", "3", "1.14", "0.14", "0.1", "0.2"),
        ("bare", "2", None, None, None, "1"),
    ],
}

DEBIT = {"interchangeaction": "DeBit", "interchange_amount": "1.005"}
CREDIT = {"interchangeaction": "Credit", "interchange_amount": "1.005"}
OFF_US_FIELDS = {"transactiondomain": OFF_US}
FEE = {"service_fees": "0.05"}
PAID = {"txndetailsid": "paid"}

# Case name -> (transaction type, column overrides, expected cost lines, expected revenue lines).
# Lines are space-separated and formatted as "before VAT/after VAT", with "?" for null.
CASES = {
    "a tariff bears no VAT without interchange": ("RECEIVE_P2P", {}, "0.13/0.13", ""),
    "owed interchange is rounded and brings VAT": (
        "RECEIVE_P2P",
        DEBIT,
        "1.14/1.15",
        "",
    ),
    "a padded action is no debit": (
        "RECEIVE_P2P",
        {**DEBIT, "interchangeaction": " debit"},
        "0.13/0.13",
        "",
    ),
    "a debit of unknown amount costs an unknown sum": (
        "RECEIVE_P2P",
        {"interchangeaction": "debit"},
        "?/?",
        "",
    ),
    "a receipt without a tariff has no line": ("RECEIVE_P2P", OFF_US_FIELDS, "", ""),
    "two tariffs give two lines": ("RECEIVE_DEPOSIT", {}, "1/1 2/2", ""),
    "half the fee of a bill crosses the network": (
        "BILL_PAYMENT",
        {**FEE, **OFF_US_FIELDS},
        "0.025/0.025",
        "0.05/0.05",
    ),
    "a top-up within the provider costs nothing": ("TOP_UP", FEE, "0/0", "0.05/0.05"),
    "an unknown fee stays unknown": ("TOP_UP", OFF_US_FIELDS, "?/?", "?/?"),
    "pending advice is settled": (
        "TOP_UP",
        {**FEE, "transactionstatus": ADVISED},
        "0/0",
        "0.05/0.05",
    ),
    "a failure is not priced": ("TOP_UP", {**FEE, "transactionstatus": FAILED}, "", ""),
    "a status is matched exactly": (
        "TOP_UP",
        {**FEE, "transactionstatus": POSTED.lower()},
        "",
        "",
    ),
    "a bank payment earns the fee of its batch": (
        "SEND_BANK_PAYMENT",
        PAID,
        "1.75/1.75",
        "10/11.4",
    ),
    "a reversed payment only costs": (
        "SEND_BANK_PAYMENT",
        {**PAID, "isreversedflag": True},
        "1.75/1.75",
        "",
    ),
    "an unknown flag earns nothing": (
        "SEND_BANK_PAYMENT",
        {**PAID, "isreversedflag": None},
        "1.75/1.75",
        "",
    ),
    "unknown VAT of a batch is a factor of one": (
        "SEND_BANK_PAYMENT",
        {"txndetailsid": "untaxed"},
        "0/0",
        "4/4",
    ),
    "a payment without records is priced at zero": (
        "SEND_BANK_PAYMENT",
        {},
        "0/0",
        "0/0",
    ),
    "a deposit adds its VAT factors": (
        "SEND_SME_DEPOSIT",
        {"transactionreference": "full"},
        "0.8/0.87",
        "5/6.4",
    ),
    "two unknown factors double the fees": (
        "SEND_SME_DEPOSIT",
        {"transactionreference": "bare"},
        "1.5/1.57",
        "2/4",
    ),
    "a deposit without a tariff keeps its line": (
        "SEND_SME_DEPOSIT",
        OFF_US_FIELDS,
        "?/?",
        "0/0",
    ),
    "payroll has no cost": (
        "SEND_SME_PAYROLL_DEPOSIT",
        {"transactionreference": "bare"},
        "",
        "2/4",
    ),
    "a subscription earns its amount": (
        "SEND_SME_SUBSCRIPTION_PAYMENT",
        {"txn_amount": "30"},
        "",
        "30/30",
    ),
    "a subscription of unknown amount earns zero": (
        "SEND_SME_SUBSCRIPTION_PAYMENT",
        {},
        "",
        "0/0",
    ),
    "a reversed subscription has no line": (
        "SEND_SME_SUBSCRIPTION_PAYMENT",
        {"isreversedflag": True},
        "",
        "",
    ),
    "a transfer earns unrounded interchange": (
        "SEND_P2P",
        {**CREDIT, **OFF_US_FIELDS},
        "",
        "1.005/1.005",
    ),
    "a transfer within the provider earns none": ("SEND_P2P", CREDIT, "", "0/0"),
    "cash earns interchange and fee": (
        "ATM_CASH_OUT",
        {**CREDIT, **FEE, "hasservicefees": True},
        "",
        "1.055/1.055",
    ),
    "cash earns a fee that is not due": (
        "ATM_CASH_IN",
        {**CREDIT, **FEE, "hasservicefees": False},
        "",
        "0.05/0.05",
    ),
    "a reversal gives the fee back": (
        "ATM_CASH_OUT_REVERSAL",
        {"service_fees": "-2"},
        "",
        "-2/-2",
    ),
    "a virtual card earns its amount": (
        "CREATE_VCN_FEES",
        {"txn_amount": "10"},
        "",
        "10/10",
    ),
    "an advance earns a due fee": (
        "SEND_REDEEM_SME_INADVANCE_DEPOSIT",
        {**FEE, "hasservicefees": True},
        "",
        ".05/.05",
    ),
    "an advance earns no other fee": (
        "SEND_REDEEM_SME_INADVANCE_DEPOSIT",
        FEE,
        "",
        "0/0",
    ),
    "a merchant payment has no rule": ("MERCHANT_PAYMENT", FEE, "", ""),
}


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    transactions = [
        transaction(name, short_type, **overrides)
        for name, (short_type, overrides, *_) in CASES.items()
    ]
    pricing_tables = {
        table: make_rows(table, *rows) for table, rows in PRICING_TABLES.items()
    }
    sources = make_sources(
        spark, tmp_path_factory.mktemp("rules"), transactions * 2, **pricing_tables
    )
    lines = defaultdict(list)
    for book in (COSTS, REVENUES):
        for line in book.lines(sources).collect():
            lines[book.measure, line.id].append(line)
    return lines


def amounts(line):
    return tuple(None if part == "?" else Decimal(part) for part in line.split("/"))


@pytest.mark.parametrize("case", CASES)
def test_totals(books, case):
    for measure, expected_spec in zip(("cost", "revenue"), CASES[case][2:]):
        actual = (
            (line[f"{measure}_before_vat"], line[f"{measure}_after_vat"])
            for line in books[measure, case]
        )
        assert Counter(actual) == Counter(map(amounts, expected_spec.split())), measure


def test_discount_is_zero_when_a_component_is_null(books):
    [line] = books["cost", "two unknown factors double the fees"]
    assert (
        line.employee_discount,
        line.transaction_discount,
        line.discount,
        line.price,
    ) == (1, 0, 0, None)


def test_null_fee_is_preserved_only_for_payroll(books):
    [deposit] = books["revenue", "two unknown factors double the fees"]
    [payroll] = books["revenue", "payroll has no cost"]
    assert (deposit.transaction_fees, payroll.transaction_fees) == (0, None)


def test_rate_validity_is_inclusive_and_null_end_defaults_to_as_of_time(
    spark, tmp_path
):
    start = datetime(2024, 1, 1)
    rate_change = datetime(2024, 2, 1)
    as_of = datetime(2024, 3, 1)
    epsilon = datetime.resolution
    timestamps = {
        "early": start - epsilon,
        "start": start,
        "switch": rate_change,
        "clock": as_of,
        "late": as_of + epsilon,
    }
    payments = [
        transaction(txn_id, "SEND_BANK_PAYMENT", transaction_createdat_local=ts)
        for txn_id, ts in timestamps.items()
    ]
    txn_type = kind("SEND_BANK_PAYMENT")
    rates = make_rows(
        "txn_proc_cost_table",
        (txn_type, "old", "x", "1", start, rate_change),
        (txn_type, "new", "x", "2", rate_change),
    )
    lines = COSTS.lines(
        make_sources(spark, tmp_path, payments, txn_proc_cost_table=rates), as_of
    ).collect()
    assert Counter((line.id, line.entity) for line in lines) == Counter(
        [
            ("early", None),
            ("start", "old"),
            ("switch", "old"),
            ("switch", "new"),
            ("clock", "new"),
            ("late", None),
        ]
    )
    assert {line.cost_before_vat for line in lines} == {0}


def test_malformed_number_fails_only_the_book_that_reads_it(spark, tmp_path):
    # The malformed values are synthetic test data.
    records = make_rows(
        "bankpaymenttransactions",
        ("details-a", None, "1", "N/A"),
        ("stray", None, "1,50", "1"),
    )
    sources = make_sources(
        spark,
        tmp_path,
        [transaction("a", "SEND_BANK_PAYMENT")],
        bankpaymenttransactions=records,
    )
    assert COSTS.lines(sources).first().cost_before_vat == 1
    with pytest.raises(
        SparkRuntimeException, match="transaction a is not a number: platformfees=N/A"
    ):
        REVENUES.lines(sources).collect()


@pytest.mark.parametrize("book", [COSTS, REVENUES], ids=["costs", "revenues"])
def test_rules_in_a_book_are_mutually_exclusive(spark, awkward_dir, book):
    match_count_expr = " + ".join(
        f"int(({rule.applies}) IS TRUE)" for rule in book.rules
    )
    assert (
        Sources.from_folder(spark, awkward_dir)
        .transactions.selectExpr(f"max({match_count_expr})")
        .first()[0]
        == 1
    )
