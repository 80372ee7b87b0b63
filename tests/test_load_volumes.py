"""Tests for the shuffle and write volume of fact loads when no table is small enough to broadcast."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from marginbook.loads import replays
from marginbook.loads.fact_load import draft_batch, load_fact
from marginbook.operators import joins
from marginbook.plain_sql import load_sql_statement
from marginbook.plans.fact import build_fact
from marginbook.storage.schemas import ContractViolation
from marginbook.storage.table import open_table
from marginbook.streaming.runner import keep_latest
from tests.support import (
    FAILED,
    LARGE_ROW_COUNT,
    ON_US,
    assert_matches_sql,
    collect_multiset,
    kind,
    make_sources,
    make_rows,
    measure_shuffle_bytes,
    transaction,
)

pytestmark = [pytest.mark.slow, pytest.mark.usefixtures("beyond_broadcast")]

MAY = datetime(2024, 5, 1)


@pytest.fixture
def empty_fact(spark, many_facts, tmp_path):
    return draft_batch(
        open_table(spark, str(tmp_path)), many_facts.rows().limit(0), scheduled=False
    ).publish()


def test_singleton_transactions_are_shuffled_only_for_wallet_join(spark, many_sources):
    assert (
        measure_shuffle_bytes(spark, lambda: build_fact(many_sources).collect())
        < 130 * LARGE_ROW_COUNT
    )


def test_multiple_tariffs_fan_out_only_settled_transactions(spark, tmp_path):
    tariffs = make_rows(
        "network_cost", *((kind("RECEIVE_P2P"), ON_US, amount, "1") for amount in "12")
    )
    rows = [
        transaction("settled", "RECEIVE_P2P"),
        transaction("failed", "RECEIVE_P2P", transactionstatus=FAILED),
    ]
    df = build_fact(make_sources(spark, tmp_path, rows, network_cost=tariffs))
    assert collect_multiset(df.select("txn_key", "total_profit")) == {
        ("settled", -1): 1,
        ("settled", -2): 1,
        ("failed", 0): 1,
    }


def test_stream_shuffles_initial_batch_once(spark, many_sources, tmp_path):
    state = open_table(spark, str(tmp_path))
    batch_df = many_sources.transactions
    single_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: batch_df.repartition("loaddate").collect()
    )
    assert (
        measure_shuffle_bytes(spark, lambda: keep_latest(state, batch_df))
        < 1.5 * single_shuffle_bytes
    )


def test_unmatched_rows_are_pruned_when_keys_exceed_bloom_filter_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_MAX_WORDS", 64)
    df = spark.range(LARGE_ROW_COUNT).withColumn("wide", expr("sha2(string(id), 512)"))
    actual = []
    keys_df = spark.range(LARGE_ROW_COUNT - 9, 2 * LARGE_ROW_COUNT).union(
        spark.range(1)
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: actual.extend(joins.filter_by_keys(df, keys_df).collect())
        )
        < 70 * LARGE_ROW_COUNT
    )
    assert sorted(row.id for row in actual) == [
        0,
        *range(LARGE_ROW_COUNT - 9, LARGE_ROW_COUNT),
    ]


def test_sibling_lookup_skips_singleton_transactions(spark, many_sources, empty_fact):
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: load_fact(many_sources, empty_fact.root, MAY, revisit_siblings=True),
    )
    assert shuffle_bytes < 160 * LARGE_ROW_COUNT
    assert open_table(spark, empty_fact.root).rows().count() == LARGE_ROW_COUNT


def test_large_incremental_load_prices_singleton_transactions_without_extra_shuffle(
    spark, many_sources, empty_fact
):
    assert (
        measure_shuffle_bytes(
            spark, lambda: load_fact(many_sources, empty_fact.root, MAY)
        )
        < 160 * LARGE_ROW_COUNT
    )
    assert open_table(spark, empty_fact.root).rows().count() == LARGE_ROW_COUNT


def test_total_exceeding_eighteen_digit_precision_is_preserved(spark, tmp_path):
    fees = make_rows(
        "disbursementtransactions",
        ("reference-huge", "0", "12345678901234.5"),
        ("reference-low", "0", "2"),
    )
    rows = [transaction(name, "SEND_SME_PAYROLL_DEPOSIT") for name in ("huge", "low")]
    df = build_fact(make_sources(spark, tmp_path, rows, disbursementtransactions=fees))
    assert dict(df.select("txn_key", "total_profit").collect()) == {
        "huge": Decimal("12345678901234.5"),
        "low": 2,
    }


def test_distinct_count_does_not_shuffle_unique_keys(spark, many_facts):
    df, actual = many_facts.rows(), []
    duplicate_df = df.filter(col("id") == df.first().id)
    df = df.union(duplicate_df).union(
        duplicate_df.withColumns({"id": lit("other"), "txn_key": lit(None)})
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: actual.extend(replays.describe_fact(df).collect())
        )
        < 30 * LARGE_ROW_COUNT
    )
    assert [row[:3] for row in actual] == [
        (LARGE_ROW_COUNT + 2, LARGE_ROW_COUNT, LARGE_ROW_COUNT + 1)
    ]


def test_duplicate_ids_are_rejected_before_stored_rows_are_rewritten(
    spark, many_facts, tmp_path
):
    df = many_facts.rows()
    table = open_table(spark, str(tmp_path)).overwrite(df).publish()

    def assert_batch_rejected():
        with pytest.raises(ContractViolation, match=f"{2 * LARGE_ROW_COUNT} rows"):
            draft_batch(table, df.union(df))

    assert measure_shuffle_bytes(spark, assert_batch_rejected) < 40 * LARGE_ROW_COUNT
    assert not list(tmp_path.glob("data/*/taken=*"))


def test_date_and_time_keys_resolve_regardless_of_creation_time(spark, tmp_path):
    created = {
        "unknown": None,
        "later": datetime(2025, 1, 1, 0, 0, 59),
        "ancient": datetime(1901, 1, 1, 0, 0, 1),
    }
    commit = {"transaction_commitat_local": datetime(2024, 3, 31, 2, 30, 59, 999999)}
    rows = [
        transaction(name, transaction_createdat_local=time, **commit)
        for name, time in created.items()
    ]
    date_dim = make_rows("date_dimension", (7, date(2024, 3, 31)))
    time_dim = make_rows("time_dimension", (9, "02:30:00"))
    df = build_fact(
        make_sources(
            spark, tmp_path, rows, date_dimension=date_dim, time_dimension=time_dim
        )
    )
    assert collect_multiset(
        df.select("date_txn_commit_key", "time_txn_commit_key", "time_txn_modified_key")
    ) == {(7, 9, None): 3}


def test_sibling_safe_load_of_large_tables_matches_sql(spark, awkward_dir):
    loaded_df = replays.fact_sibling_safe_load(spark, awkward_dir)
    assert_matches_sql(
        loaded_df, load_sql_statement("fact_sibling_safe_load"), awkward_dir
    )
