"""Tests that compare transfer graph results with a brute-force reference over all pairs of legs."""

import random
from collections import Counter, defaultdict

import pytest

from marginbook.graphs.transfers import payroll_transfer_reach, transfer_wallet_rank
from tests.support import kind, read_settled_transactions, transaction, write_tables

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def chain_dir(spark, tmp_path_factory):
    """Write a long chain from a payroll wallet to a reference shared by many wallets, plus sparse random transfers."""
    rng = random.Random(2)
    legs = [
        ("SEND_SME_PAYROLL_DEPOSIT", None, wallet) for wallet in ("w00", "w70", "w71")
    ]
    for step in range(10):
        legs += [
            ("SEND_P2P", f"step{step}", f"w{step:02}"),
            ("RECEIVE_P2P", f"step{step}", f"w{step + 1:02}"),
        ]
    legs += [("SEND_P2P", "crowd", f"w{i}") for i in [10, *range(10, 25)]]
    legs += [("RECEIVE_P2P", "crowd", f"w{i}") for i in range(20, 40)]
    for side in ("SEND_P2P", "RECEIVE_P2P"):
        legs += [
            (side, f"r{rng.randrange(50)}", f"w{rng.randrange(35, 90)}")
            for _ in range(60)
        ]
    rows = [
        transaction(
            str(i), short_type, transactionreference=reference, walletdetailsid=wallet
        )
        for i, (short_type, reference, wallet) in enumerate(legs)
    ]
    return write_tables(tmp_path_factory.mktemp("chain"), transactions_dimension=rows)


@pytest.fixture(params=["chain_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_activity_and_transfers(folder):
    activity = [
        row
        for row in read_settled_transactions(folder)
        if row["walletdetailsid"] is not None
    ]
    legs = defaultdict(list)
    for row in activity:
        legs[row["txntype"]].append(
            (row["transactionreference"], row["walletdetailsid"])
        )
    return activity, [
        (sender, receiver)
        for send_ref, sender in legs[kind("SEND_P2P")]
        for receive_ref, receiver in legs[kind("RECEIVE_P2P")]
        if send_ref is not None and send_ref == receive_ref and sender != receiver
    ]


def test_payroll_reach_matches_breadth_first_search(spark, folder):
    activity, transfers = read_activity_and_transfers(folder)
    payroll_wallets = {
        row["walletdetailsid"]
        for row in activity
        if row["txntype"] == kind("SEND_SME_PAYROLL_DEPOSIT")
    }
    shortest = {wallet: (0, wallet) for wallet in payroll_wallets}
    previous = None
    while shortest != previous:
        previous = dict(shortest)
        for sender, receiver in transfers:
            if sender in previous:
                candidate = (previous[sender][0] + 1, previous[sender][1])
                shortest[receiver] = min(shortest.get(receiver, candidate), candidate)
    wallets = sorted({row["walletdetailsid"] for row in activity})
    actual = sorted(map(tuple, payroll_transfer_reach(spark, folder).collect()))
    assert actual == [
        (wallet, *shortest.get(wallet, (None, None))) for wallet in wallets
    ]


def test_wallet_rank_matches_pagerank(spark, folder):
    _, transfers = read_activity_and_transfers(folder)
    sent = Counter(sender for sender, _ in transfers)
    received = Counter(receiver for _, receiver in transfers)
    wallets = sorted(sent | received)
    scores = {wallet: 1 / len(wallets) for wallet in wallets}
    for _ in range(20):
        dangling_mass = sum(
            score for wallet, score in scores.items() if not sent[wallet]
        )
        inflow = {wallet: dangling_mass / len(wallets) for wallet in wallets}
        for sender, receiver in transfers:
            inflow[receiver] += scores[sender] / sent[sender]
        scores = {
            wallet: 0.15 / len(wallets) + 0.85 * inflow[wallet] for wallet in wallets
        }
    actual = sorted(map(tuple, transfer_wallet_rank(spark, folder).collect()))
    assert actual == [
        (name, sent[name], received[name], pytest.approx(scores[name], rel=1e-9))
        for name in wallets
    ]
