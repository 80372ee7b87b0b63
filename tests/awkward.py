"""Small source tables covering the edge cases the schemas allow. All values, including malformed ones, are synthetic.

Values are drawn from small pools, so every join has duplicate keys on both sides, timestamps tie and fall on
boundaries, and a third of the rows are skewed to one wallet. Only two invariants hold: dimension ids are unique, and
transaction rows with the same id and load date are exact duplicates.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from tests.support import (
    ADVISED,
    FAILED,
    OFF_US,
    ON_US,
    PENDING,
    POSTED,
    kind,
    make_rows,
)

_TYPES = """
    RECEIVE_AGENT_CASH_IN RECEIVE_DEPOSIT RECEIVE_EXPAYNET BILL_PAYMENT TOP_UP SEND_SME_SUBSCRIPTION_PAYMENT
    SEND_REDEEM_SME_INADVANCE_DEPOSIT CREATE_VCN_FEES MERCHANT_PAYMENT ATM_CASH_IN ATM_CASH_IN_REVERSAL
""".split()
_COMMON_TYPES = """
    SEND_P2P RECEIVE_P2P ATM_CASH_OUT ATM_CASH_OUT_REVERSAL SEND_BANK_PAYMENT SEND_SME_DEPOSIT SEND_SME_PAYROLL_DEPOSIT
""".split()

_TICK = timedelta(microseconds=1)
_DAYS = [
    datetime(2024, *day)
    for day in ((1, 31), (3, 1), (3, 10, 2), (4, 1), (5, 1), (6, 1), (6, 15), (6, 30))
]
_GAPS = [timedelta(minutes=minutes) for minutes in (0, 30, 60, 72 * 60)]
_TIMESTAMPS = [
    day + gap + jitter
    for day in _DAYS
    for gap in _GAPS
    for jitter in (-_TICK, 0 * _TICK, 0 * _TICK, _TICK)
]

_FEES = [
    "2.50",
    "2.5",
    " 2.50 ",
    "250e-2",
    "0",
    "-1.25",
    "+.5",
    "7.",
    "0.333333",
    "10.01",
]
_VATS = ["1.14", "1.140", "1", "0.14", "0"]
_MALFORMED_NUMBERS = ["", "N/A", "1,50", "14%", "٣", "NaN", "1e", "2.5\n", "1d", "1e14"]
_CLIENT_DETAILS_JSON = [
    *(
        f'{{"clientId": "{client_id}", "channel": "app"}}'
        for client_id in (1, 1, 1, 2, 3, 4, 99)
    ),
    '{"channel":"ussd","clientId":2}',
    '{"client\\u0049d": "3"}',
    '{"clientId": " 1"}',
    '{"clientId": null}',
    '{"clientId": true}',
    '{"clientId": "true"}',
    '{"clientid": "1"}',
    '{"referrer": {"clientId": "1"}}',
    '{"clientId": "1"',
    '{"clientId": "1"} and more',
    '{"clientId": "1"}, {}',
    "{'clientId': '1'}",
    '[{"clientId": "1"}]',
    "{}",
    "",
]


def _make_ids(prefix: str, size: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(size)]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_or_null(values: Sequence):
        return None if rng.random() < 0.06 else rng.choice(values)

    def make_table(name: str, size: int, *pools: Sequence) -> list[dict]:
        rows = [[sample_or_null(values) for values in pools] for _ in range(size)]
        return make_rows(name, *rows, *rows[: size // 8])

    def make_dimension(name: str, size: int, *pools: Sequence) -> list[dict]:
        return make_rows(
            name,
            *(
                [key, *map(sample_or_null, pools)]
                for key in _make_ids(f"{name[0]}-", size)
            ),
        )

    types = [kind(name) for name in _TYPES + 3 * _COMMON_TYPES]
    domains = [ON_US, OFF_US]
    flags = [True, False]
    mostly_true = [True, True, False]
    details = _make_ids("d", 500)
    references = _make_ids("r", 25)
    batches = _make_ids("b", 25)
    wallets = [*_make_ids("w", 30), "", "é", "\uff57", "😀"]
    numbers = _make_ids("n", 40)
    clients = [*"12345", "true"]
    amounts = ["0", "0.01", "0.05", "1", "2.75", "-3.10", "100", "333.33", "99999.99"]

    column_pools = (
        *(
            details,
            references,
            types,
            domains,
            [*[POSTED] * 6, ADVISED, PENDING, FAILED, POSTED.lower()],
        ),
        *(
            [False, False, True],
            ["debit", "DEBIT", "Credit", "credit", " credit", "", "None"],
        ),
        *(
            ["0.005", "-0.005", "1.23456", "0"],
            flags,
            amounts,
            amounts,
            wallets + ["w0"] * 16,
            _CLIENT_DETAILS_JSON,
        ),
        *(_TIMESTAMPS, _TIMESTAMPS, [*_TIMESTAMPS, datetime(1970, 1, 1)]),
    )
    transaction_rows = []
    for transaction_id in [*_make_ids("t", 700), "", "é", "\uff57", "😀"]:
        row = list(map(sample_or_null, column_pools))
        for load_date in dict.fromkeys(
            sample_or_null(_TIMESTAMPS) for _ in range(rng.choice([1, 1, 1, 2, 3]))
        ):
            row = [
                sample_or_null(values) if rng.random() < 0.15 else value
                for value, values in zip(row, column_pools)
            ]
            transaction_rows += [[transaction_id, *row, load_date]] * rng.choice(
                [*[1] * 9, 2, 3]
            )
    rng.shuffle(transaction_rows)

    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(182)] + [
        date(2024, 5, 1)
    ]
    minutes = [
        f"{hour:02}:{minute:02}:00" for hour in (0, 1, 2, 23) for minute in range(60)
    ] + ["00:30:00", "03:00:30"]
    prices = ["0.1250", "0.1251", "0.005", "2"]
    profiles = _make_ids("p", 3)
    partners = _make_ids("q", 2)
    industries = ["Retail", " retail ", "", "Oil"]
    dirty_fees = _FEES + _MALFORMED_NUMBERS
    return {
        "transactions_dimension": make_rows(
            "transactions_dimension", *transaction_rows
        ),
        "wallets_dimension": make_dimension(
            "wallets_dimension",
            60,
            wallets,
            numbers,
            profiles,
            partners,
            mostly_true,
            _TIMESTAMPS,
        ),
        "clients_dimension": make_dimension(
            "clients_dimension",
            14,
            clients,
            ["Acme"],
            industries,
            mostly_true,
            _TIMESTAMPS,
        ),
        "employees_dimension": make_dimension(
            "employees_dimension",
            90,
            numbers,
            clients,
            _TIMESTAMPS,
            _TIMESTAMPS,
            mostly_true,
            _TIMESTAMPS,
        ),
        "profiles_dimension": make_dimension(
            "profiles_dimension", 12, profiles, partners, ["basic", "gold"], mostly_true
        ),
        "date_dimension": make_rows("date_dimension", *enumerate(days)),
        "time_dimension": make_rows("time_dimension", *enumerate(minutes)),
        "network_cost": make_table(
            "network_cost", 50, types, domains, prices, ["1.14", "1.15", "1"]
        ),
        "txn_proc_cost_table": make_table(
            "txn_proc_cost_table",
            16,
            [kind("SEND_BANK_PAYMENT"), kind("TOP_UP")],
            "xy",
            "xy",
            prices,
            _TIMESTAMPS,
            _TIMESTAMPS,
        ),
        "bankpaymenttransactions": make_table(
            "bankpaymenttransactions", 600, details, batches, _FEES, _FEES
        )
        + make_table(
            "bankpaymenttransactions", 20, ["stray"], ["stray"], dirty_fees, dirty_fees
        ),
        "bankpayments": make_table("bankpayments", 35, batches, _FEES, _VATS, _FEES)
        + make_table("bankpayments", 20, ["stray"], dirty_fees, dirty_fees, dirty_fees),
        "disbursementtransactions": make_table(
            "disbursementtransactions",
            30,
            references,
            _FEES,
            _FEES,
            _VATS,
            _VATS,
            _FEES,
            _FEES,
        )
        + make_table("disbursementtransactions", 20, ["stray"], *[dirty_fees] * 6),
    }
