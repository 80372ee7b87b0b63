"""Test the width of rows shuffled by loads and their audits, and that reducing it is lossless."""

from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import expr
from marginbook.loads.fact_load import build_new, load_fact, rebuild_with_siblings
from marginbook.loads.replays import fact_sql_by_name, run_initial_load
from marginbook.plans.fact import build_fact
from marginbook.storage.table import open_table
from tests.support import (
    LARGE_ROW_COUNT,
    collect_multiset,
    make_large_sources,
    make_sources,
    make_rows,
    measure_shuffle_bytes,
    transaction,
)

pytestmark = [pytest.mark.slow, pytest.mark.usefixtures("beyond_broadcast")]

MAY = datetime(2024, 5, 1)

# Synthetic keys: hex strings, and strings that could be mistaken for hex or for its decoded bytes.
EDGE_CASE_KEYS = (
    "",
    "a",
    "0a",
    "61",
    "ab",
    "AB",
    "aB",
    "00",
    "\x00",
    "\x01",
    "a\x01",
    "abc\n",
    " ab ",
    "é",
    "f" * 10_000,
)


def test_sibling_lookup_avoids_shuffling_new_rows(spark, many_sources):
    paired_df = many_sources.transactions.withColumn(
        "txndetailsid", expr("string(int(txndetailsid) DIV 2)")
    )
    sources = many_sources.having(transactions_dimension=paired_df)
    is_new = expr("loaddate IS NOT NULL")
    expected = Counter()
    actual = Counter()
    baseline_bytes = measure_shuffle_bytes(
        spark,
        lambda: expected.update(collect_multiset(build_new(sources, MAY, is_new))),
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: actual.update(
                collect_multiset(rebuild_with_siblings(sources, MAY, is_new))
            ),
        )
        < 1.5 * baseline_bytes
    )
    assert actual == expected and actual.total() == LARGE_ROW_COUNT


def test_transitive_sibling_is_priced_but_not_rebuilt(spark, tmp_path):
    rows = [
        transaction("new", txndetailsid="second", service_fees="1", loaddate=MAY),
        transaction(
            "moved",
            txndetailsid="second",
            service_fees="10",
            loaddate=datetime(2024, 3, 9),
        ),
        transaction("moved", txndetailsid="first", service_fees="100"),
        transaction("left", txndetailsid="first", service_fees="1000"),
    ]
    sources = make_sources(spark, tmp_path, rows)
    table = load_fact(
        sources, run_initial_load(sources).root, MAY, revisit_siblings=True
    ).table
    assert {row.txn_key for row in table.added().collect()} == {"new", "moved"}
    profits_df = table.rows().groupBy("txn_key").sum("total_profit")
    # Each details id has two zero-cost lines, so the join counts each of its fees twice.
    assert dict(profits_df.collect()) == {
        "new": 2 * 11,
        "moved": 2 * 1111,
        "left": 2 * 1100,
    }


def test_fact_sql_by_name_counts_transactions_using_compact_keys(spark, tmp_path):
    make_large_sources(spark, tmp_path)
    stages_df = fact_sql_by_name(spark, str(tmp_path), "counted_fact")
    stage_rows = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: stage_rows.extend(stages_df.filter("stage = 'second'").collect()),
        )
        < 28 * LARGE_ROW_COUNT
    )
    assert [
        (row.fact_rows, row.transactions, row.total_profit) for row in stage_rows
    ] == [(LARGE_ROW_COUNT, LARGE_ROW_COUNT, LARGE_ROW_COUNT)]


def test_partitioned_write_shuffles_compact_keys(spark, many_facts, tmp_path):
    df = many_facts.rows()
    table = replace(open_table(spark, str(tmp_path)), layout="date_txn_created_key")
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: df.repartition("date_txn_created_key").collect()
    )
    assert (
        measure_shuffle_bytes(spark, lambda: table.overwrite(df).publish())
        < 0.7 * baseline_bytes
    )
    assert collect_multiset(open_table(spark, table.root).rows()) == collect_multiset(
        df
    )


def test_partitioned_write_preserves_edge_case_keys(spark, tmp_path):
    df = spark.createDataFrame(
        list(enumerate((*EDGE_CASE_KEYS, None))), "number int, `odd key` string"
    )
    table = replace(open_table(spark, str(tmp_path)), layout="number % 2")
    assert collect_multiset(table.overwrite(df).rows()) == collect_multiset(df)
    assert collect_multiset(
        table.overwrite(df.select("number")).rows()
    ) == collect_multiset(df.select("number"))


def test_wallet_join_shuffles_compact_keys(spark, many_sources):
    assert (
        measure_shuffle_bytes(spark, lambda: build_fact(many_sources).collect())
        < 75 * LARGE_ROW_COUNT
    )


def test_fact_build_preserves_edge_case_keys(spark, tmp_path):
    keys_by_owner_id = {str(i): key for i, key in enumerate(EDGE_CASE_KEYS)}
    sources = make_sources(
        spark,
        tmp_path,
        [
            transaction(key, walletdetailsid=n, clientdetails=f'{{"clientId": {n}}}')
            for n, key in keys_by_owner_id.items()
        ],
        wallets_dimension=make_rows(
            "wallets_dimension",
            *((key, n, n, None, None, True) for n, key in keys_by_owner_id.items()),
        ),
        clients_dimension=make_rows(
            "clients_dimension",
            *((key, n, None, None, True) for n, key in keys_by_owner_id.items()),
        ),
    )
    assert collect_multiset(
        build_fact(sources).select("txn_key", "wallet_key", "client_key")
    ) == {(key,) * 3: 1 for key in EDGE_CASE_KEYS}
