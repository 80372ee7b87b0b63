"""Tests for fact table loads: watermarks, batch validation, interruptions, corrections and concurrent writes."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, concat, count_distinct, explode, lit, sequence
from marginbook.loads import constraints
from marginbook.loads.arrivals import load_arrived_files
from marginbook.loads.fact_load import (
    NO_WATERMARK,
    draft_batch,
    load_fact,
    get_watermark,
)
from marginbook.loads.replays import sources_as_of, transactions_keyed_replace
from marginbook.plans.fact import build_fact
from marginbook.scratch import materialize, materialize_measured
from marginbook.sources.catalog import TRANSACTIONS, Sources
from marginbook.storage.schemas import ContractViolation
from marginbook.storage.table import Snapshot, open_table
from tests.support import (
    PENDING,
    configured,
    make_sources,
    make_rows,
    transaction,
    write_rows,
    write_tables,
)

pytestmark = [pytest.mark.slow, pytest.mark.usefixtures("as_if_large")]

APRIL = datetime(2024, 4, 1)
MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)
WATERMARK = datetime(2024, 4, 1, 3)
LATER = datetime(2024, 4, 10)

DELIVERIES = [
    transaction("kept", service_fees="1", loaddate=WATERMARK),
    transaction("changed", service_fees="2", transactionstatus=PENDING),
    transaction("changed", service_fees="2", loaddate=LATER),
    transaction("elder", service_fees="3", txndetailsid="basket"),
    transaction(
        "younger",
        service_fees="3",
        txndetailsid="basket",
        loaddate=LATER,
        transaction_createdat_local=LATER,
    ),
    transaction("undated", service_fees="4", loaddate=None),
]

# Profit by transaction. The complete "basket" group joins two cost lines to two revenue lines, giving four rows.
PROFITS_AFTER_APRIL = {"kept": 1, "changed": 0, "elder": 3}
PROFITS_AFTER_MAY = {"kept": 1, "changed": 2, "elder": 3, "younger": 12}
PROFITS_AFTER_REBUILD = {"kept": 1, "changed": 4, "elder": 12, "younger": 12}


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    return make_sources(spark, tmp_path_factory.mktemp("loads"), DELIVERIES)


@pytest.fixture(scope="module")
def april_rows(sources):
    return materialize(build_fact(sources_as_of(sources, APRIL), APRIL))


@pytest.fixture
def fact(spark, april_rows, tmp_path):
    return draft_batch(open_table(spark, str(tmp_path / "fact")), april_rows).publish()


def get_profit_by_transaction(table):
    current_df = open_table(table.spark, table.root).rows()
    return dict(current_df.groupBy("txn_key").sum("total_profit").collect())


def test_incremental_load_reads_rows_after_watermark_and_is_idempotent(sources, fact):
    load = load_fact(sources, fact.root, MAY)
    assert (load.mode, load.watermark, get_profit_by_transaction(fact)) == (
        "incremental",
        WATERMARK,
        PROFITS_AFTER_MAY,
    )
    assert (
        load.table.rows().filter("txn_key = 'kept'").collect()
        == fact.rows().filter("txn_key = 'kept'").collect()
    )

    rerun_table = load_fact(sources, fact.root, JUNE).table
    assert (rerun_table.version, get_watermark(rerun_table)) == (
        load.table.version,
        datetime(2024, 5, 1, 3),
    )
    assert rerun_table.added().isEmpty()


def test_revisit_siblings_reprices_loaded_transactions(sources, fact):
    load_fact(sources, fact.root, MAY, revisit_siblings=True)
    assert get_profit_by_transaction(fact) == PROFITS_AFTER_REBUILD


def test_interrupted_load_leaves_table_unchanged_and_can_be_retried(sources, fact):
    def interrupt_load(draft):
        assert draft.added().count() == 2
        raise InterruptedError

    with pytest.raises(InterruptedError):
        load_fact(sources, fact.root, MAY, audit=interrupt_load)
    assert get_profit_by_transaction(fact) == PROFITS_AFTER_APRIL
    assert load_fact(sources, fact.root, MAY).watermark == WATERMARK
    assert get_profit_by_transaction(fact) == PROFITS_AFTER_MAY


def test_empty_initial_load_does_not_advance_watermark(
    spark, empty_dir, sources, tmp_path
):
    table = load_fact(Sources.from_folder(spark, empty_dir), str(tmp_path), APRIL).table
    assert load_fact(sources, table.root, MAY).watermark == NO_WATERMARK
    assert get_profit_by_transaction(table) == PROFITS_AFTER_REBUILD


def test_large_fact_table_writes_each_day_to_a_single_file(spark, sample_dir, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table = load_fact(
            Sources.from_folder(spark, sample_dir), str(tmp_path), MAY
        ).table
    files_per_day = (
        table.rows()
        .groupBy("date_txn_created_key")
        .agg(count_distinct("_metadata.file_name"))
    )
    assert len(table.live_folders) > 1
    assert {file_count for _, file_count in files_per_day.collect()} == {1}


@pytest.mark.parametrize(
    ("spoil", "offending"),
    [
        (lambda df: df.withColumn("note", lit("")), ["note"]),
        (
            lambda df: df.withColumnRenamed("amount", "txn_amount"),
            ["amount", "txn_amount"],
        ),
        (
            lambda df: df.withColumn(
                "total_profit", col("total_profit").cast("double")
            ),
            ["total_profit"],
        ),
        (lambda df: df.limit(1).withColumn("id", lit(None).cast("string")), ["id"]),
        (lambda df: df.union(df), ["id"]),
        (lambda df: df.withColumn("txn_key", lit("takes stored ids")), ["id"]),
    ],
    ids=["added", "renamed", "retyped", "null id", "repeated id", "stored id"],
)
def test_invalid_batch_is_rejected(spark, fact, april_rows, spoil, offending):
    with pytest.raises(ContractViolation) as exc_info:
        draft_batch(fact, spoil(april_rows)).publish()
    assert list(exc_info.value.faults) == offending
    assert open_table(spark, fact.root).version == fact.version


def test_small_batch_reusing_id_from_large_table_is_rejected(fact, april_rows):
    copies_df = april_rows.withColumn("copy", explode(sequence(lit(1), lit(20))))
    table = fact.overwrite(
        copies_df.withColumn("id", concat("id", "copy")).drop("copy").repartition(20)
    ).publish()
    with pytest.raises(ContractViolation, match="repeated"):
        draft_batch(table, table.rows().limit(1).withColumn("txn_key", lit("new")))


def test_target_schema_mismatch_requires_full_refresh(sources, fact):
    fact.overwrite(fact.rows().drop("profile_key")).publish()
    with pytest.raises(ContractViolation, match="profile_key"):
        load_fact(sources, fact.root, MAY)
    assert load_fact(sources, fact.root, MAY, full_refresh=True).mode == "full"
    assert get_profit_by_transaction(fact) == {**PROFITS_AFTER_REBUILD, "undated": 4}


def test_file_based_load_handles_late_rows_and_concurrent_writer(spark, tmp_path):
    folder = write_tables(tmp_path / "sources")
    target = str(tmp_path / "fact")

    def write_source_file(name, loaddate):
        rows = [transaction(name, service_fees="1", loaddate=loaddate)]
        write_rows(
            tmp_path / "sources" / TRANSACTIONS / f"{name}.parquet", TRANSACTIONS, rows
        )

    def run_load(audit=None):
        return load_arrived_files(
            spark, lambda: Sources.from_folder(spark, folder), target, MAY, audit=audit
        )

    def run_concurrent_load(draft):
        write_source_file("slow", datetime(2024, 1, 1))
        run_load()

    write_source_file("first", APRIL)
    run_load()
    write_source_file("second", LATER)
    table = run_load(audit=run_concurrent_load)
    assert (table.version, get_profit_by_transaction(table)) == (
        2,
        {"first": 1, "second": 1, "slow": 1},
    )


@pytest.mark.parametrize("new_rows", [1, 30])
def test_malformed_value_in_unrelated_old_record_does_not_fail_batch(
    spark, fact, tmp_path, new_rows
):
    # The malformed value is synthetic test data.
    feed = make_rows("bankpaymenttransactions", ("details-old", "batch", "N/A"))
    rows = [
        transaction("old", "SEND_BANK_PAYMENT"),
        *(transaction(f"old {n}") for n in range(9)),
    ]
    rows += [transaction(str(n), loaddate=LATER) for n in range(new_rows)]
    malformed_sources = make_sources(
        spark, tmp_path / "spoilt", rows, bankpaymenttransactions=feed
    )
    assert (
        load_fact(malformed_sources, fact.root, MAY).table.added().count() == new_rows
    )


def test_batch_scans_stored_fact_once_with_column_pruning(
    fact, april_rows, monkeypatch
):
    full_reads = []
    plans = []
    original_rows = Snapshot.rows

    def capture_plan(df, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize_measured(df, **metrics)

    monkeypatch.setattr(
        Snapshot, "rows", lambda table: full_reads.append(table) or original_rows(table)
    )
    monkeypatch.setattr(constraints, "materialize_measured", capture_plan)
    with configured(fact.spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        draft_batch(fact, april_rows.limit(1))
    [scan] = [
        line
        for plan in plans
        for line in plan.splitlines()
        if fact.live_folders[0] in line
    ]
    assert len(full_reads) == 1 and scan.endswith("struct<id:string,txn_key:string>")


def test_keyed_replace_materializes_empty_source(spark, empty_dir):
    assert not any(
        empty_dir in file
        for file in transactions_keyed_replace(spark, empty_dir).inputFiles()
    )
