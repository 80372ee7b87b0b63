"""Check reports, audits and reconciliations against hand-computed results, including ties and boundary cases."""

import hashlib
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from marginbook.jobs import batch_jobs
from marginbook.plans.fact import build_fact
from tests.support import (
    FAILED,
    OFF_US,
    ON_US,
    PENDING,
    POSTED,
    collect_multiset,
    kind,
    make_rows,
    transaction,
    write_tables,
)

pytestmark = pytest.mark.slow

MAR, APR, JUN = (date(2024, month, 1) for month in (3, 4, 6))
DAYS = [date(2024, 3, 5), date(2024, 3, 6), date(2024, 4, 3), date(2024, 4, 4), JUN]
NOON = datetime(2024, 3, 5, 12)
LONG_AGO = datetime(2000, 1, 1)
FAR_AHEAD = datetime(2099, 1, 1)
TOP_UP = kind("TOP_UP")
BANK = kind("SEND_BANK_PAYMENT")
RECEIPT = kind("RECEIVE_P2P")
PAYROLL = "SEND_SME_PAYROLL_DEPOSIT"

_COLUMN_ALIASES = {
    "at": "transaction_createdat_local",
    "modified": "transaction_modifiedat_local",
    "commit": "transaction_commitat_local",
    "wallet": "walletdetailsid",
    "details": "txndetailsid",
    "reference": "transactionreference",
    "status": "transactionstatus",
    "domain": "transactiondomain",
    "fee": "service_fees",
    "amount": "txn_amount",
}


def row(txn_id, short_type="TOP_UP", client=None, **overrides):
    columns = {
        _COLUMN_ALIASES.get(key, key): value
        for key, value in {"at": NOON, **overrides}.items()
    }
    return transaction(
        txn_id,
        short_type,
        clientdetails=client and f'{{"clientId": "{client}"}}',
        **columns,
    )


def after(seconds=0, **kwargs):
    return NOON + timedelta(seconds=seconds, **kwargs)


def make_tables(**tables):
    return {table: list(values) for table, values in tables.items()}


def named(tables):
    return {table: make_rows(table, *values) for table, values in tables.items()}


def to_decimal_multiset(rows):
    return Counter(
        tuple(
            Decimal(str(value)) if isinstance(value, float) else value
            for value in record
        )
        for record in rows
    )


FACT_REPORT_CASES = {
    "daily-profit": [
        (DAYS[0], TOP_UP, ON_US, 1, 0, 4, 4, 4),
        (DAYS[1], TOP_UP, OFF_US, 1, 4, 8, 4, 4),
        (DAYS[2], TOP_UP, ON_US, 1, 0, -1, -1, -1),
        (DAYS[3], TOP_UP, ON_US, 1, 0, -1, -1, -2),
        (JUN, TOP_UP, ON_US, 1, 0, 3, 6, 6),
    ],
    "partner-rollup": [
        (3, "bank", "Gold", MAR, 1, 1, 4, 4),
        (3, "bank", "Gold", APR, 2, 1, -2, -2),
        (3, None, None, MAR, 1, 1, 8, 4),
        (3, None, None, JUN, 1, 1, 3, 6),
        (2, "bank", "Gold", None, 3, 1, 2, 2),
        (2, None, None, None, 2, 1, 11, 10),
        (1, "bank", None, None, 3, 1, 2, 2),
        (1, None, None, None, 2, 1, 11, 10),
        (0, None, None, None, 5, 2, 13, 12),
    ],
    "client-profit": [
        ("1", MAR, 1, 1, 4, 4, None, 1),
        ("2", MAR, 1, 0, 8, 4, None, 1),
        ("1", APR, 1, 1, -1, -1, -5, 1),
        ("2", JUN, 1, 0, 3, 6, None, 1),
    ],
    "employee-split": [
        ("retail", True, 2, 1, 1, 3, 3, 3),
        ("unknown", False, 2, 1, 1, 11, 10, 10),
    ],
    "wallet-concentration": [("B", 10, 1, 10, 1), ("A", 2, 2, 12, 6)],
    "wallet-rolling": [
        ("A", DAYS[0], 4, 4, 1, None),
        ("A", DAYS[2], -1, 3, 2, 29),
        ("A", DAYS[3], -1, -2, 2, 1),
        ("B", DAYS[1], 4, 4, 1, None),
        ("B", JUN, 6, 6, 1, 87),
    ],
    "wallet-cohorts": [
        (MAR, 0, 2, 2, 8, 8),
        (MAR, 1, 2, 1, -2, 6),
        (MAR, 3, 2, 1, 6, 12),
    ],
    "vat": [
        (MAR, TOP_UP, 4, 0, 0, 0, 0, 0),
        (APR, TOP_UP, 8, 4, 0, 0, 0, 0),
        (None, TOP_UP, 1, 0, 0, 0, 0, 0),
    ],
    "worst-losses": [
        (APR, TOP_UP, 1, "c", "A", -1, 2, -2),
        (APR, TOP_UP, 2, "d", "A", -1, 2, -2),
    ],
    "inflation": [
        (MAR, TOP_UP, 2, 0, 8, 8, 0),
        (APR, TOP_UP, 2, 0, -2, -2, 0),
        (JUN, TOP_UP, 1, 1, 6, 3, 3),
    ],
}


# Job name -> (input transactions, other source tables, expected rows).
SOURCE_REPORT_CASES = {
    "bank_batch_fee_allocation": (
        [
            row(name, "SEND_BANK_PAYMENT", details=name, amount=amount)
            for name, amount in zip("abcde", "11120")
        ],
        make_tables(
            bankpaymenttransactions=zip("abceadb", "xxxxyyz"),
            bankpayments=[
                (batch, None, None, fee)
                for batch, fee in zip("xxyz", ("0.995", "0.5", "1", "-1"))
            ],
        ),
        [("x", "a", 3, 1, 0.34), ("x", "b", 3, 1, 0.33), ("x", "c", 3, 1, 0.33)]
        + [("y", "a", 2, 1, 0.33), ("y", "d", 2, 1, 0.67)],
    ),
    "reversal_matching": (
        [
            *(row(name, "ATM_CASH_OUT", reference="r", amount="9") for name in "ab"),
            row("too late", "ATM_CASH_OUT", reference="r", at=after(9)),
            row("x", "ATM_CASH_OUT_REVERSAL", reference="r", at=after(1.9)),
            row("y", "ATM_CASH_OUT_REVERSAL", reference="r", amount="7"),
            row("z", "ATM_CASH_IN_REVERSAL", reference="r"),
        ],
        {},
        [
            ("x", "a", 1, None, False, 2),
            ("y", "a", 0, 2, False, 1),
            ("z", None, None, None, None, None),
        ],
    ),
    "payroll_cash_out": (
        [
            *(
                row(name, PAYROLL, client=name, wallet="w", amount="100")
                for name in "12"
            ),
            row(
                "in time",
                "ATM_CASH_OUT",
                wallet="w",
                at=after(hours=72),
                amount="30",
                fee="1",
            ),
            row(
                "too late",
                "ATM_CASH_OUT",
                wallet="w",
                at=after(1, hours=72),
                amount="5",
            ),
            row(
                "reversed", "ATM_CASH_OUT", wallet="w", amount="7", isreversedflag=True
            ),
        ],
        {},
        [("1", MAR, 1, 100, 1, 30, 1), ("2", MAR, 1, 100, 0, 0, 0)],
    ),
    "audit_employment_matches": (
        [row(name, PAYROLL, wallet=name, amount=name) for name in "12345"],
        make_tables(
            wallets_dimension=[
                (name, name, name, None, None, name != "1") for name in "12345"
            ],
            employees_dimension=[
                (name, name, None, start, end, True)
                for name, start, end in (
                    ("3", NOON, NOON),
                    ("4", NOON, None),
                    ("5", after(1), None),
                )
            ],
        ),
        [
            (None, "no_wallet", 1, 1),
            (None, "no_employee", 1, 2),
            (None, "matched", 1, 3),
        ]
        + [(None, "open_end", 1, 4), (None, "outside_period", 1, 5)],
    ),
    "audit_load_lag": (
        [
            *(
                row(name, modified=after(-lag))
                for name, lag in zip("aabcd", (-0.5, -0.5, 7, 86400.9, 86401))
            ),
            row("a", loaddate=after(days=1)),
            row("a", loaddate=None),
        ],
        {},
        [
            (DAYS[0], 4, 1, 0, 1, 7, 86401),
            (DAYS[1], 1, 0, 1, 0, None, None),
            (None, 1, 0, 0, 0, None, None),
        ],
    ),
    "audit_key_resolution": (
        [row("a", client=1, wallet="w", commit=FAR_AHEAD)] * 2,
        make_tables(
            wallets_dimension=[(name, "w", None, None, None, True) for name in "xy"],
            clients_dimension=[("c", "1")],
            date_dimension=enumerate(DAYS),
        ),
        [
            ("wallet", TOP_UP, "ambiguous", 2, 1),
            ("client", TOP_UP, "not_current", 2, 1),
            ("created_date", TOP_UP, "resolved", 2, 1),
            ("modified_date", TOP_UP, "no_value", 2, 0),
            ("commit_date", TOP_UP, "unknown", 2, 1),
        ],
    ),
    "audit_current_rows": (
        [],
        make_tables(
            wallets_dimension=[
                (name, wallet, None, None, None, True)
                for name, wallet in zip("aBc", "wwv")
            ],
            clients_dimension=[("c", None)],
        ),
        [
            ("wallets_dimension", "w", None, 2, 2, 0, "B,a"),
            ("clients_dimension", None, None, 1, 0, 1, ""),
        ],
    ),
    "audit_rate_coverage": (
        [row("before", at=after(-2)), row("on the edge"), row("later", at=after(1))],
        make_tables(
            txn_proc_cost_table=[
                (TOP_UP, "", "", "5", after(-1), NOON),
                *[(TOP_UP, "", "", "2", NOON)] * 2,
            ]
        ),
        [(TOP_UP, DAYS[0], 3, 1, 1, 4)],
    ),
    "audit_rule_coverage": (
        [
            row("a", domain=OFF_US, amount="3"),
            row("b", domain=OFF_US, fee="1"),
            row("c", "RECEIVE_P2P"),
        ],
        make_tables(network_cost=[(TOP_UP, OFF_US, "1", "1")] * 2),
        [(TOP_UP, OFF_US, 2, 3, 1, 0, 1, 0, 1), (RECEIPT, ON_US, 1, 0, 0, 1, 0, 1, 0)],
    ),
    "audit_vat_factors": (
        [row("a", "SEND_BANK_PAYMENT", details="a")],
        make_tables(
            bankpaymenttransactions=[("a", "x")],
            bankpayments=[("x", None, "1.145", "10")],
        ),
        [("cost", BANK, None, 1, 0, 0), ("revenue", BANK, 1.15, 1, 10, 11.45)],
    ),
    "audit_sample_by_type": (
        [
            *(row(str(number), amount="2") for number in range(50)),
            row("failed", status=FAILED),
        ],
        {},
        [
            (name, TOP_UP, MAR, digest, 2, None, 50, 2)
            for digest, name in sorted(
                (hashlib.sha256(b"audit-2024:%d" % n).hexdigest(), str(n))
                for n in range(50)
            )
        ][:25],
    ),
    "wallet_version_at_transaction": (
        [row("a", wallet="w"), row("early", wallet="w", at=after(-1))],
        make_tables(
            wallets_dimension=[
                (n, "w", None, n, "p", n == "3", after(n == "3")) for n in "123"
            ]
        ),
        [("a", "2", "2", "p", False), ("early", None, None, None, None)],
    ),
    "transaction_status_changes": (
        [row("a", status=PENDING, loaddate=None), *[row("a", amount="5")] * 2]
        + [row("a", isreversedflag=True, loaddate=datetime(2024, 4, 1))],
        {},
        [(TOP_UP, PENDING, POSTED, 1, 0, 0, 5), (TOP_UP, POSTED, POSTED, 1, 1, 1, 0)],
    ),
    "tariff_what_if": (
        [row("a", "RECEIVE_P2P")],
        make_tables(network_cost=[(RECEIPT, ON_US, "0.25", "1.14")]),
        [(0.9, RECEIPT, 1, 0.23, 0.23, -0.02), (1, RECEIPT, 1, 0.25, 0.25, 0)]
        + [(1.1, RECEIPT, 1, 0.28, 0.28, 0.03), (1.25, RECEIPT, 1, 0.31, 0.31, 0.06)],
    ),
    "bank_payment_reconciliation": (
        [
            row(
                name,
                "SEND_BANK_PAYMENT",
                details=name,
                status=FAILED if name == "b" else POSTED,
            )
            for name in "bcdefg"
        ],
        make_tables(
            bankpaymenttransactions=[
                *zip("aefgg", "xzyxx"),
                ("d", "x", "2.5"),
                ("d", "x", "2.50"),
            ],
            bankpayments=[("x",), ("x",), ("y", "1"), ("y", "2")],
        ),
        [
            ("a", 0, 0, 1, 1, "no_transaction"),
            ("b", 1, 0, 0, 0, "not_settled"),
            ("c", 1, 1, 0, 0, "no_feed"),
            ("d", 1, 1, 2, 1, "conflicting_feed"),
            ("e", 1, 1, 1, 0, "no_batch"),
            ("f", 1, 1, 1, 2, "conflicting_batch"),
            ("g", 1, 1, 1, 1, "matched"),
        ],
    ),
    "disbursement_fee_statement": (
        [row(name, PAYROLL, client=1, reference=name) for name in "abcd"],
        make_tables(
            # The malformed values are synthetic test data.
            disbursementtransactions=[
                *[("a", "1", " 250e-2 ", None, None, "0.5")] * 2,
                *zip("bbc", ("1", "1.0", "?")),
            ]
        ),
        [("1", MAR, 4, 1, 2, 3.5, 0.5)],
    ),
    "interchange_net_daily": (
        [
            row(
                action,
                domain=OFF_US,
                commit=after(days=day),
                interchangeaction=action,
                interchange_amount=amount,
            )
            for action, day, amount in (
                ("DEBIT", 0, "1.5"),
                ("debit", 0, None),
                ("Credit", 1, "2"),
                ("debit ", 1, "9"),
            )
        ],
        {},
        [(DAYS[0], 2, 0, 1, 1.5, 0, -1.5, -1.5), (DAYS[1], 0, 1, 0, 0, 2, 2, 0.5)],
    ),
    "commit_delay_by_hour": (
        [
            row("open"),
            *(
                row(str(delay), commit=after(delay))
                for delay in (-1, 0, 0.0019, 5, 43200)
            ),
        ],
        {},
        [(TOP_UP, 2, 12, 6, 1, 1, 1, 43_200_000, 1)],
    ),
    "transaction_own_margin": (
        [
            row("a", "RECEIVE_P2P"),
            row("b", fee="9"),
            row("b", fee="5", loaddate=FAR_AHEAD),
        ],
        make_tables(
            network_cost=[(RECEIPT, ON_US, None, "1"), (RECEIPT, ON_US, "-5", "1")]
        ),
        [("a", MAR, RECEIPT, 0, 0, 0, True), ("b", MAR, TOP_UP, 0, 5, 5, False)],
    ),
}


@pytest.mark.parametrize("name", SOURCE_REPORT_CASES)
def test_source_report_matches_expected_rows(spark, tmp_path, name):
    transactions, other_tables, expected = SOURCE_REPORT_CASES[name]
    folder = write_tables(
        tmp_path, transactions_dimension=transactions, **named(other_tables)
    )
    assert collect_multiset(batch_jobs()[name](spark, folder)) == to_decimal_multiset(
        expected
    )
