"""Test that streaming jobs produce the same final result regardless of file order, batching or crashes."""

import random
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from marginbook.plain_sql import load_sql_statement
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.sources.catalog import TRANSACTIONS, Sources
from marginbook.storage.schemas import ContractViolation
from marginbook.storage.table import Snapshot, open_table
from marginbook.streaming.clients import client_volume_job
from marginbook.streaming.fact import fact_job
from marginbook.streaming.intake import (
    intake_job,
    intake_outcomes,
    open_transactions,
    open_transactions_job,
)
from marginbook.streaming.replay import replay
from marginbook.streaming.revenue import (
    BANK_TABLES,
    bank_revenue_job,
    hourly_revenue_job,
)
from marginbook.streaming.runner import Landing, StreamJob, open_result_table
from marginbook.streaming.sessions import wallet_sessions_job
from marginbook.streaming.transfers import transfer_legs, transfer_legs_job
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    read_rows,
    make_rows,
    transaction,
    write_rows,
)

pytestmark = pytest.mark.slow


def stored_rows(spark, store):
    return open_result_table(spark, store).rows()


# Name of the SQL statement that defines the expected result -> (job factory, result reader).
STREAMS = {
    "stream_fact_upsert": (partial(fact_job, clock=REPORTING_CLOCK), stored_rows),
    "stream_transaction_intake": (intake_job, intake_outcomes),
    "stream_open_transactions": (open_transactions_job, open_transactions),
    "stream_hourly_fee_revenue": (hourly_revenue_job, stored_rows),
    "revenue_bank_payments": (bank_revenue_job, stored_rows),
    "stream_client_volume": (client_volume_job, stored_rows),
    "stream_transfer_legs": (transfer_legs_job, transfer_legs),
    "stream_wallet_sessions": (wallet_sessions_job, stored_rows),
}


class StreamHarness:
    """Manage the landing directory and store for one streaming job, restarting the job on each delivery."""

    def __init__(self, static_sources, landing_dir, make_job):
        self.folder, self.deliveries = landing_dir, 0
        for table in BANK_TABLES:
            (landing_dir / table).mkdir()
        self.job = make_job(
            Landing(str(landing_dir), static_sources), str(landing_dir / "store")
        )

    def land(self, rows, table=TRANSACTIONS):
        self.deliveries += 1
        write_rows(self.folder / table / f"{self.deliveries}.parquet", table, rows)

    def deliver(self, rows, table=TRANSACTIONS):
        self.land(rows, table)
        self.job.catch_up()
        return stored_rows(self.job.stream.sparkSession, self.job.store)


@contextmanager
def crashing():
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        yield


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_reordering_duplicates_and_crash(
    spark, awkward_dir, tmp_path, as_if_large, name
):
    make_job, read_result = STREAMS[name]
    harness = StreamHarness(Sources.from_folder(spark, awkward_dir), tmp_path, make_job)
    rng = random.Random(7)
    tables = {table: read_rows(awkward_dir, table) for table in BANK_TABLES}

    def crash_before_checkpoint_commit(batch_df, batch_id):
        harness.job.process(batch_df, batch_id)
        raise InterruptedError

    for batch_index in range(3):
        for table, rows in tables.items():
            harness.land(
                rows[batch_index::3] + rng.sample(rows, len(rows) // 10), table
            )
        if batch_index == 1:
            with crashing():
                replace(harness.job, process=crash_before_checkpoint_commit).catch_up()
        else:
            harness.job.catch_up()
    assert_matches_sql(
        read_result(spark, harness.job.store), load_sql_statement(name), awkward_dir
    )


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("partitioned")
    sources = Sources.from_folder(spark, awkward_dir)
    for table, partition_column in zip(BANK_TABLES, ("txntype", "platformfees", "vat")):
        sources[table].write.partitionBy(partition_column).parquet(
            f"{output_dir}/{table}"
        )
    return str(output_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_partitioned_files_give_the_same_result(
    spark, awkward_dir, partitioned_dir, tmp_path, name
):
    make_job, read_result = STREAMS[name]
    make_job(
        Landing(partitioned_dir, Sources.from_folder(spark, awkward_dir)), str(tmp_path)
    ).catch_up()
    assert_matches_sql(
        read_result(spark, str(tmp_path)), load_sql_statement(name), awkward_dir
    )


def test_discovers_new_partitions_with_escaped_and_null_values(
    spark, empty_dir, tmp_path
):
    harness = StreamHarness(Sources.from_folder(spark, empty_dir), tmp_path, intake_job)
    rows = [transaction("a", walletdetailsid="1+1 = 100%/2"), transaction("b")]
    write_rows(tmp_path / "flat.parquet", TRANSACTIONS, rows)
    unpartitioned_df = spark.read.parquet(f"{tmp_path}/flat.parquet")
    unpartitioned_df.write.partitionBy("loaddate", "walletdetailsid").parquet(
        f"{tmp_path}/{TRANSACTIONS}/first"
    )
    harness.job.catch_up()
    assert collect_multiset(
        open_table(spark, f"{harness.job.store}/accepted").rows()
    ) == collect_multiset(unpartitioned_df)


def test_files_missing_a_schema_column_are_rejected(spark, awkward_dir, tmp_path):
    sources = Sources.from_folder(spark, awkward_dir)
    sources.transactions.drop("txntype").write.parquet(f"{tmp_path}/{TRANSACTIONS}")
    with pytest.raises(ContractViolation, match="txntype is missing"):
        Landing(str(tmp_path), sources).stream()


@pytest.mark.parametrize("layout", ["awkward_dir", "partitioned_dir"])
def test_replay_stops_and_resumes_in_any_layout(
    spark, awkward_dir, request, monkeypatch, layout
):
    started_jobs, original_start = [], StreamJob.start
    monkeypatch.setattr(
        StreamJob,
        "start",
        lambda job, **trigger: started_jobs.append(job)
        or original_start(job, **trigger),
    )
    store = replay(spark, request.getfixturevalue(layout), hourly_revenue_job)
    assert len(started_jobs) == open_result_table(spark, store).version == 3
    assert_matches_sql(
        stored_rows(spark, store),
        load_sql_statement("stream_hourly_fee_revenue"),
        awkward_dir,
    )


def test_recent_correction_does_not_rewrite_older_state_partitions(
    spark, empty_dir, tmp_path, as_if_large
):
    harness = StreamHarness(
        Sources.from_folder(spark, empty_dir), tmp_path, hourly_revenue_job
    )
    harness.deliver(
        [
            transaction(str(day), service_fees="1", loaddate=datetime(2024, 4, day))
            for day in (1, 2, 3)
        ]
    )
    initial_partitions = open_table(spark, f"{harness.job.store}/state").live_folders
    [hourly_row] = harness.deliver(
        [transaction("3", service_fees="5", loaddate=datetime(2024, 4, 4))]
    ).collect()
    assert hourly_row.revenue == 7 and len(initial_partitions) == 3
    assert set(initial_partitions) - set(
        open_table(spark, f"{harness.job.store}/state").live_folders
    ) == {initial_partitions[-1]}


def test_crash_between_state_and_result_commits_loses_no_data(
    spark, empty_dir, tmp_path, monkeypatch
):
    harness = StreamHarness(
        Sources.from_folder(spark, empty_dir), tmp_path, hourly_revenue_job
    )
    original_publish = Snapshot.publish

    def fail_on_result_publish(draft):
        if draft.root.endswith("result"):
            raise InterruptedError
        return original_publish(draft)

    harness.deliver([transaction("a", service_fees="1")])
    with monkeypatch.context() as patch, crashing():
        patch.setattr(Snapshot, "publish", fail_on_result_publish)
        harness.deliver(
            [transaction("a", service_fees="5", loaddate=datetime(2024, 4, 1))]
        )
    [hourly_row] = harness.deliver([]).collect()
    assert (
        hourly_row.transactions,
        hourly_row.revenue,
        hourly_row.late_transactions,
    ) == (1, 5, 1)


def test_provisional_revenue_line_is_replaced_when_fees_arrive(
    spark, empty_dir, tmp_path
):
    harness = StreamHarness(
        Sources.from_folder(spark, empty_dir), tmp_path, bank_revenue_job
    )
    batches = [
        (TRANSACTIONS, [transaction("a", "SEND_BANK_PAYMENT")], (0, 0)),
        (
            "bankpaymenttransactions",
            make_rows("bankpaymenttransactions", ("details-a", "batch", "1", "2")),
            (2, 0),
        ),
        ("bankpayments", make_rows("bankpayments", ("batch", None, None, "7")), (2, 7)),
    ]
    for table, rows, expected in batches:
        [line] = harness.deliver(rows, table).collect()
        assert (line.bank_fees, line.revenue_before_vat) == expected


def test_late_event_merges_sessions_and_its_correction_splits_them(
    spark, empty_dir, tmp_path
):
    harness = StreamHarness(
        Sources.from_folder(spark, empty_dir), tmp_path, wallet_sessions_job
    )

    def make_event(txn_id, offset_minutes, **overrides):
        created_at = datetime(2024, 3, 5) + timedelta(minutes=offset_minutes)
        return transaction(
            txn_id,
            walletdetailsid="w",
            transaction_createdat_local=created_at,
            **overrides,
        )

    def deliver_and_get_session_sizes(*rows):
        return [
            session.transactions
            for session in harness.deliver(rows).orderBy("session_start").collect()
        ]

    assert deliver_and_get_session_sizes(make_event("a", 10), make_event("b", 40)) == [
        1,
        1,
    ]
    assert deliver_and_get_session_sizes(make_event("bridge", 20)) == [3]
    assert deliver_and_get_session_sizes(
        make_event("bridge", 69, loaddate=datetime(2024, 4, 1))
    ) == [1, 2]
