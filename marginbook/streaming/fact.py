"""Streaming upserts into the profit fact table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginbook.loads.fact_load import draft_batch, apply_partitioning, find_siblings
from marginbook.plans.clock import REPORTING_CLOCK, utc_now
from marginbook.plans.fact import build_fact
from marginbook.plans.keys import prune_client_details
from marginbook.plans.terms import filter_sources_to_batch
from marginbook.scratch import materialize
from marginbook.storage.table import Snapshot
from marginbook.streaming.replay import replay
from marginbook.streaming.runner import (
    Landing,
    StreamJob,
    build_incremental_job,
    keep_latest,
    open_result_table,
)


def fact_job(landing: Landing, store: str, clock: datetime | None = None) -> StreamJob:
    """Build a job that maintains the fact table from each transaction's latest delivery.

    Each batch rebuilds its own transactions and any that share a details ID with a new or superseded row. The state
    has one row per transaction, so these rows also cover all inputs to their costs and revenues. If ``clock`` is not
    set, each batch uses the current UTC time.
    """

    def update_fact(fact: Snapshot, change: Snapshot) -> Snapshot:
        affected_df = change.added()
        if fact.exists:
            siblings_df = find_siblings(
                change.added().union(change.removed()), change.kept()
            )
            affected_df = affected_df.unionByName(materialize(siblings_df))
        fact_df = build_fact(
            filter_sources_to_batch(affected_df, landing.static), clock or utc_now()
        )
        return draft_batch(apply_partitioning(fact, change.rows()), fact_df)

    return build_incremental_job(
        prune_client_details(landing.stream()), store, keep_latest, update_fact
    )


def stream_fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all transactions through the fact job and return the fact table."""
    return open_result_table(
        spark, replay(spark, source_dir, partial(fact_job, clock=REPORTING_CLOCK))
    ).rows()
