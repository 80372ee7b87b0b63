"""Tests for client volume aggregation over sliding windows."""

import random
from collections import defaultdict
from datetime import date, timedelta

from marginbook.streaming.clients import PERIOD_DAYS, aggregate_period_volumes
from tests.support import collect_multiset


def test_period_volumes_use_requested_partitions_and_count_distinct_wallets(spark):
    rng, start = random.Random(1), date(2024, 1, 1)
    rows = [
        (
            rng.choice("abcde"),
            rng.choice([*"wxyz", None]),
            start + timedelta(rng.randrange(60)),
            amount,
        )
        for amount in [*range(200), *[None] * 20]
    ]
    rows_by_period = defaultdict(list)
    for client, wallet, day, amount in rows:
        for offset in range(PERIOD_DAYS):
            rows_by_period[client, day - timedelta(offset)].append(
                (wallet, amount or 0)
            )
    expected = {
        (
            *period,
            len(group),
            len({wallet for wallet, _ in group} - {None}),
            sum(amount for _, amount in group),
        ): 1
        for period, group in rows_by_period.items()
    }
    activity_df = spark.createDataFrame(
        rows, "clientid string, walletdetailsid string, day date, txn_amount int"
    )
    volumes_df = aggregate_period_volumes(activity_df, tasks=5)
    assert collect_multiset(volumes_df) == expected
    assert volumes_df.rdd.getNumPartitions() == 5
