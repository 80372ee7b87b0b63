"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from marginbook.estimates.sketches import (
    PERCENTS,
    approx_active_wallets,
    approx_amount_quantiles,
    approx_heavy_keys,
)
from marginbook.plain_sql import load_sql_statement
from tests.support import database

pytestmark = pytest.mark.slow


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_dir, awkward_dir, empty_dir):
    return {
        "large": str(data_dir / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def select(folder, columns, query_name, where="true"):
    with database(folder) as connection:
        return connection.sql(
            f"SELECT {columns} FROM ({load_sql_statement(query_name)}) WHERE {where}"
        ).fetchall()


def test_active_wallet_counts_are_within_five_percent(spark, folder):
    active_filter = "settled AND created IS NOT NULL AND walletdetailsid IS NOT NULL"
    rows = select(
        folder,
        "created::DATE, month, txntype, walletdetailsid",
        "described_rows",
        active_filter,
    )
    wallets = defaultdict(list)
    for day, month, txntype, wallet in rows:
        for period in (("day", day), ("month", month), ("all", None)):
            wallets[*period, txntype].append(wallet)

    actual = approx_active_wallets(spark, folder).collect()
    assert Counter(row[:3] for row in actual) == Counter(wallets.keys())
    for row in actual:
        assert row.source_rows == len(wallets[row[:3]])
        assert row.wallets == pytest.approx(len(set(wallets[row[:3]])), rel=0.05, abs=1)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    rows = select(
        folder,
        "txntype, month, txn_amount",
        "latest_rows",
        "settled AND txn_amount IS NOT NULL",
    )
    amounts = defaultdict(list)
    for txntype, month, amount in sorted(rows, key=lambda row: row[2]):
        amounts[txntype, month].append(amount)

    actual = approx_amount_quantiles(spark, folder).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (*group, percent) for group in amounts for percent in PERCENTS
    )
    for row in actual:
        group = amounts[row[:2]]
        lower_rank = bisect_left(group, row.amount)
        upper_rank = bisect_right(group, row.amount)
        assert row.transactions == len(group) and lower_rank < upper_rank
        assert lower_rank <= (row.percent + 0.5) / 100 * len(group) + 1
        assert upper_rank >= (row.percent - 0.5) / 100 * len(group) - 1


def test_heavy_hitters_include_keys_above_two_percent_and_none_below_one(spark, folder):
    counts = defaultdict(Counter)
    for txntype, *keys in select(
        folder, "txntype, walletdetailsid, clientid", "described_rows"
    ):
        for key_kind, key in zip(("wallet", "client"), keys):
            if key is not None:
                counts[key_kind, txntype][key] += 1

    def get_frequent_keys(min_share):
        cutoffs = {group: min_share * keys.total() for group, keys in counts.items()}
        return {
            (*group, key)
            for group, keys in counts.items()
            for key, freq in keys.items()
            if freq >= cutoffs[group]
        }

    actual = approx_heavy_keys(spark, folder).collect()
    reported = {row[:3] for row in actual}
    assert len(reported) == len(actual) and get_frequent_keys(
        0.02
    ) <= reported <= get_frequent_keys(0.01)
    for row in actual:
        assert row.group_rows == counts[row[:2]].total()
        assert (
            abs(row.estimated_rows - counts[row[:2]][row.key_value])
            <= row.group_rows // 100
        )
