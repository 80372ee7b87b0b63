"""Match the sending and receiving legs of wallet transfers as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from marginbook.functions.money import CENTS
from marginbook.functions.times import seconds_between, time_bucket
from marginbook.functions.transactions import (
    CREATED,
    ON_US,
    SETTLED,
    TRANSFER_RECEIVED,
    TRANSFER_SENT,
)
from marginbook.operators.joins import null_safe_join
from marginbook.scratch import materialize_measured
from marginbook.storage.table import Snapshot
from marginbook.streaming.replay import replay
from marginbook.streaming.runner import (
    Landing,
    StreamJob,
    build_incremental_job,
    open_result_table,
)

WAIT_SECONDS = 3600

# Time buckets span WAIT_SECONDS, so a receiving leg can only match a sending leg in the same or the previous bucket.
_BUCKET_KEY = ["transactionreference", "sent_slot"]
_SENT_SLOTS = "explode(IF(sending, array(slot), array(slot - 1, slot))) AS sent_slot"


def _match_changed_buckets(result: Snapshot, change: Snapshot) -> Snapshot:
    buckets_df, bounds = materialize_measured(
        change.added().selectExpr("transactionreference", _SENT_SLOTS).distinct(),
        first="min(sent_slot)",
        last="max(sent_slot) + 1",
    )
    in_range_df = (
        change.rows()
        .filter(col("slot").between(bounds["first"], bounds["last"]))
        .selectExpr("*", _SENT_SLOTS)
    )
    legs_df = null_safe_join(
        in_range_df, buckets_df, _BUCKET_KEY, "left_semi"
    ).distinct()
    sent_df = legs_df.filter("sending").selectExpr(
        *_BUCKET_KEY, "id AS send_id", "time AS sent_at", "txn_amount AS sent_amount"
    )
    received_df = legs_df.filter("NOT sending").selectExpr(
        "transactionreference AS answers",
        "sent_slot AS answers_slot",
        "id",
        "time",
        "txn_amount",
    )
    join_condition = f"""transactionreference = answers AND sent_slot = answers_slot
                  AND time BETWEEN sent_at AND sent_at + INTERVAL {WAIT_SECONDS} SECONDS"""
    pairs_df = sent_df.join(received_df, expr(join_condition), "left").selectExpr(
        "send_id",
        "sent_at",
        "id AS receive_id",
        f"bigint(floor(1000 * {seconds_between('sent_at', 'time')})) AS delay_ms",
        f"CAST(sent_amount - txn_amount AS {CENTS}) AS amount_gap",
        *_BUCKET_KEY,
    )
    return result.replace_keys(pairs_df, _BUCKET_KEY)


def transfer_legs_job(landing: Landing, store: str) -> StreamJob:
    """Build a job that matches settled on-us sending legs by reference to receiving legs within the following hour.

    An unmatched sending leg has a null ``receive_id`` until its match arrives, however late it is delivered.
    """
    legs_df = (
        landing.stream()
        .filter(
            f"{SETTLED} AND {ON_US} AND ({TRANSFER_SENT} OR {TRANSFER_RECEIVED}) AND {CREATED} IS NOT NULL"
        )
        .selectExpr(
            "id",
            f"{TRANSFER_SENT} AS sending",
            "transactionreference",
            f"{CREATED} AS time",
            f"{time_bucket(CREATED, WAIT_SECONDS)} AS slot",
            "txn_amount",
        )
    )
    return build_incremental_job(
        legs_df, store, Snapshot.append, _match_changed_buckets
    )


def transfer_legs(spark: SparkSession, store: str) -> DataFrame:
    """Return the matched pairs and unmatched sending legs."""
    return open_result_table(spark, store).rows().drop(*_BUCKET_KEY)


def stream_transfer_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all transactions through the transfer legs job and return the matched pairs and unmatched sending legs."""
    return transfer_legs(spark, replay(spark, source_dir, transfer_legs_job))
