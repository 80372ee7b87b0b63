"""Tests that loads limit their table scans without dropping rows."""

from datetime import datetime

import pytest

from marginbook.loads.fact_load import draft_batch, apply_partitioning, load_fact
from marginbook.loads.replays import fact_full_refresh, run_initial_load
from marginbook.plain_sql import load_sql_statement
from marginbook.plans.fact import build_fact
from marginbook.storage.table import open_table
from tests.support import (
    LARGE_ROW_COUNT,
    assert_matches_sql,
    collect_multiset,
    make_sources,
    make_rows,
    measure_rows_read,
    transaction,
)

pytestmark = pytest.mark.slow

LATER = datetime(2024, 4, 10)
MAY = datetime(2024, 5, 1)
HISTORY = [transaction(f"old {number}", service_fees="1") for number in range(2000)]


def test_small_batch_does_not_rescan_source_at_every_step(spark, tmp_path, as_if_large):
    sources = make_sources(
        spark,
        tmp_path,
        [*HISTORY, transaction("new", service_fees="2", loaddate=LATER)],
    )
    target, loads = run_initial_load(sources).root, []
    # Three scans of the transactions and one of the stored fact table.
    assert measure_rows_read(
        spark, lambda: loads.append(load_fact(sources, target, MAY))
    ) < 5 * len(HISTORY)
    assert collect_multiset(
        loads[0].table.added().select("txn_key", "total_profit")
    ) == {("new", 2): 1}


def test_batch_keeps_duplicates_and_null_keys_but_skips_null_loaddate(
    spark, tmp_path, at_any_size
):
    rows = [
        transaction("elder", txndetailsid="basket", service_fees="3"),
        transaction("younger", txndetailsid="basket", service_fees="3", loaddate=LATER),
        *[transaction("copied", service_fees="5", loaddate=LATER)] * 2,
        transaction("no details", txndetailsid=None, service_fees="7", loaddate=LATER),
        transaction(None, service_fees="9", loaddate=LATER),
        transaction("undated", service_fees="11", loaddate=None),
    ]
    sources = make_sources(spark, tmp_path, rows)
    added_df = load_fact(sources, run_initial_load(sources).root, MAY).table.added()
    expected = [("younger", 12), ("copied", 10), ("no details", 0), (None, 9)]
    assert collect_multiset(
        added_df.select("txn_key", "total_profit")
    ) == dict.fromkeys(expected, 1)


def test_batch_with_only_null_details_ids_is_not_treated_as_empty(spark, tmp_path):
    sources = make_sources(
        spark, tmp_path, [transaction("new", txndetailsid=None, loaddate=LATER)]
    )
    added_df = load_fact(sources, run_initial_load(sources).root, MAY).table.added()
    assert collect_multiset(added_df.select("txn_key")) == {("new",): 1}


def test_written_batch_is_not_rescanned_for_metrics(
    spark, many_facts, tmp_path, beyond_broadcast
):
    fact_df, drafts = many_facts.rows(), []
    table = open_table(spark, str(tmp_path)).overwrite(fact_df.limit(1)).publish()
    # One scan to write the batch, one to validate its ids, and two for each of its two keys.
    assert (
        measure_rows_read(spark, lambda: drafts.append(draft_batch(table, fact_df)))
        < 7 * LARGE_ROW_COUNT
    )
    assert (drafts[0].rows().count(), drafts[0].removed().count()) == (
        LARGE_ROW_COUNT,
        1,
    )


def test_empty_batch_leaves_table_unchanged(spark, many_facts, tmp_path, at_any_size):
    fact_df = many_facts.rows()
    table = (
        apply_partitioning(open_table(spark, str(tmp_path)), fact_df)
        .overwrite(fact_df.limit(3))
        .publish()
    )
    assert collect_multiset(
        draft_batch(table, fact_df.filter("id = ''")).rows()
    ) == collect_multiset(table.rows())


def test_large_build_scans_transactions_five_times(spark, tmp_path, beyond_broadcast):
    rows = [
        transaction("payroll", "SEND_SME_PAYROLL_DEPOSIT"),
        transaction("no status", "SEND_SME_PAYROLL_DEPOSIT", transactionstatus=None),
        transaction("no type", txntype=None),
    ]
    fees = make_rows(
        "disbursementtransactions",
        *((row["transactionreference"], "0", "2") for row in rows),
    )
    sources = make_sources(
        spark, tmp_path, HISTORY + rows, disbursementtransactions=fees
    )
    actual = []
    assert measure_rows_read(
        spark, lambda: actual.extend(build_fact(sources).collect())
    ) < 6 * len(HISTORY)
    expected = [
        ("payroll", 2),
        ("no status", 0),
        ("no type", 0),
        *((row["id"], 1) for row in HISTORY),
    ]
    assert sorted((row.txn_key, row.total_profit) for row in actual) == sorted(expected)


def test_full_refresh_of_large_tables_with_nulls_and_duplicates_matches_sql(
    spark, awkward_dir, beyond_broadcast
):
    assert_matches_sql(
        fact_full_refresh(spark, awkward_dir),
        load_sql_statement("fact_full_refresh"),
        awkward_dir,
    )
