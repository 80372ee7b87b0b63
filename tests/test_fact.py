"""Tests for the fact table's keys and grain, using hand-calculated expected rows."""

import re
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from marginbook.loads.constraints import FACT_SCHEMA
from marginbook.plain_sql import load_sql_statement
from marginbook.plans.fact import build_fact, transaction_profit
from marginbook.sources.catalog import Sources
from tests.support import (
    FAILED,
    OFF_US,
    assert_matches_sql,
    configured,
    kind,
    make_sources,
    make_rows,
    transaction,
)

START = datetime(2024, 1, 1)
CREATED = datetime(2024, 3, 5, 10, 30, 45)
END = datetime(2099, 12, 31)
CLIENT = '{"clientId": 7}'

TRANSACTIONS = [
    transaction(
        "plain",
        service_fees="3",
        txn_amount="12.34",
        transaction_commitat_local=datetime(2024, 7, 1, 23, 59),
    ),
    transaction("failed", service_fees="3", transactionstatus=FAILED),
    *[transaction("copied", service_fees="3")] * 2,
    transaction("left", txndetailsid="basket", service_fees="1"),
    transaction("right", "CREATE_VCN_FEES", txndetailsid="basket", txn_amount="10"),
    transaction("unbooked", txndetailsid=None, service_fees="3"),
    transaction("odd cent", service_fees="0.05", transactiondomain=OFF_US),
    transaction("refund", service_fees="-0.05", transactiondomain=OFF_US),
    transaction("two rates", "SEND_BANK_PAYMENT"),
    transaction("employed", walletdetailsid="worker", clientdetails=CLIENT),
    transaction("no client", walletdetailsid="worker"),
    transaction("endless job", walletdetailsid="veteran", clientdetails=CLIENT),
    transaction("retired wallet", walletdetailsid="retired"),
    transaction("two versions", walletdetailsid="double", service_fees="3"),
]
TABLES = {
    "date_dimension": [(305, date(2024, 3, 5))],
    "time_dimension": [(1030, "10:30:00"), (2359, "23:59:00")],
    "wallets_dimension": [
        ("w1", "worker", "010", "gold", "bank", True),
        ("w2", "veteran", "011", "gold", "shop", True),
        ("w3", "retired", "010", "gold", "bank", False),
        ("w4", "double", None, None, None, True),
        ("w5", "double", None, None, None, True),
    ],
    "profiles_dimension": [
        ("p1", "gold", "bank", "Gold", True),
        ("p2", "gold", "bank", "Gold", None),
    ],
    "employees_dimension": [
        ("e1", "010", "7", CREATED, END, True),
        ("e2", "011", "7", START, None, True),
    ],
    "clients_dimension": [("c1", "7", "Acme", "retail", True)],
    "bankpaymenttransactions": [("details-two rates", None, "2")],
    "txn_proc_cost_table": [
        (kind("SEND_BANK_PAYMENT"), "x", None, "1", START),
        (kind("SEND_BANK_PAYMENT"), None, "x", "1", START),
    ],
}


@pytest.fixture(scope="module")
def fact(spark, tmp_path_factory):
    tables = {table: make_rows(table, *rows) for table, rows in TABLES.items()}
    by_transaction = defaultdict(list)
    for row in build_fact(
        make_sources(spark, tmp_path_factory.mktemp("fact"), TRANSACTIONS, **tables)
    ).collect():
        by_transaction[row.txn_key].append(row)
    return by_transaction


@pytest.mark.parametrize(
    ("name", "costs_revenues_and_profits"),
    [
        ("plain", ["0 3 3"]),
        ("failed", ["0 0 0"]),
        ("copied", ["0 3 6"]),
        ("left", ["0 1 1", "0 10 10"]),
        ("right", ["0 1 1", "0 10 10"]),
        ("unbooked", ["0 0 0"]),
        ("odd cent", ["0.03 0.05 0.03"]),
        ("refund", ["-0.03 -0.05 -0.03"]),
        ("two rates", ["2 0 -4"]),
        ("two versions", ["0 3 3", "0 3 3"]),
    ],
)
def test_measures(fact, name, costs_revenues_and_profits):
    actual = sorted(
        (row.total_cost_before_vat, row.total_revenue_before_vat, row.total_profit)
        for row in fact[name]
    )
    assert actual == [
        tuple(map(Decimal, row.split())) for row in costs_revenues_and_profits
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("employed", ("w1", "p1", "e1", "c1", True)),
        ("no client", ("w1", "p1", "e1", None, False)),
        ("endless job", ("w2", None, None, "c1", False)),
        ("retired wallet", (None, None, None, None, False)),
    ],
)
def test_party_dimension_keys(fact, name, expected):
    [row] = fact[name]
    assert (
        row.wallet_key,
        row.profile_key,
        row.employee_key,
        row.client_key,
        row.is_employee,
    ) == expected


def test_date_and_time_keys_are_resolved_independently(fact):
    [row] = fact["plain"]
    assert (row.date_txn_created_key, row.time_txn_created_key) == (305, 1030)
    assert (row.date_txn_commit_key, row.time_txn_commit_key) == (None, 2359)
    assert (row.date_txn_modified_key, row.time_txn_modified_key) == (None, None)


def test_ids_are_unique_and_loaddate_is_local_run_time(fact):
    rows = [row for rows in fact.values() for row in rows]
    assert len({row.id for row in rows}) == len(rows)
    assert all(re.fullmatch("[0-9a-f]{32}", row.id) for row in rows)
    assert {row.loaddate for row in rows} == {datetime(2024, 8, 1, 3)}


def test_empty_sources_produce_empty_fact_with_expected_schema(spark, empty_dir):
    fact_df = build_fact(Sources.from_folder(spark, empty_dir))
    assert fact_df.schema.simpleString() == FACT_SCHEMA.simpleString()
    assert fact_df.collect() == []


def test_fact_is_independent_of_session_time_zone(spark, awkward_dir):
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(
            transaction_profit(spark, awkward_dir),
            load_sql_statement("transaction_profit"),
            awkward_dir,
        )
