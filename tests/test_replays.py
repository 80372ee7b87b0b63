"""Test the load replay helpers."""

from datetime import datetime

import pytest

from marginbook.loads import replays
from marginbook.loads.replays import _hash_rows
from marginbook.storage.table import open_table
from tests.support import collect_multiset, measure_rows_read, transaction, write_tables


@pytest.fixture
def restart_dir(spark, tmp_path):
    """Write two transactions for the initial load (one with a null id) and two for the next (one redelivered)."""
    next_load_date = datetime(2024, 4, 10)
    rows = [
        transaction("old"),
        transaction(None),
        *(transaction(txn_id, loaddate=next_load_date) for txn_id in ("old", "new")),
    ]
    return write_tables(tmp_path, transactions_dimension=rows)


def test_hash_rows_returns_two_bigints_sensitive_to_null_position(spark):
    hashes_df = _hash_rows(
        spark.createDataFrame(
            [("a", None), ("a", None), (None, "a"), ("a", "")], "x string, y string"
        )
    )
    assert [dtype for _, dtype in hashes_df.dtypes] == ["bigint", "bigint"]
    assert sorted(collect_multiset(hashes_df).values()) == [1, 1, 2]


@pytest.mark.slow
def test_restart_stages_with_identical_files_share_one_scan(spark, restart_dir):
    stages_df = replays.fact_load_restart(spark, restart_dir)
    stage_rows = []
    assert (
        measure_rows_read(spark, lambda: stage_rows.extend(stages_df.collect()))
        == 2 + 3
    )
    counts_by_stage = {
        row.stage: (row.fact_rows, row.transactions, row.distinct_ids)
        for row in stage_rows
    }
    assert counts_by_stage == {
        "first": (2, 1, 2),
        "stopped": (2, 1, 2),
        "restarted": (3, 2, 3),
        "repeated": (3, 2, 3),
    }


@pytest.mark.slow
def test_restart_replay_detects_publish_by_interrupted_run(
    spark, restart_dir, monkeypatch
):
    def interrupt_after_publish(draft):
        draft.publish()
        raise InterruptedError

    monkeypatch.setattr(replays, "_interrupt", interrupt_after_publish)
    counts_by_stage = dict(
        replays.fact_load_restart(spark, restart_dir)
        .select("stage", "fact_rows")
        .collect()
    )
    assert counts_by_stage == {"first": 2, "stopped": 3, "restarted": 3, "repeated": 3}
