"""Wallet sessionization: consecutive transactions less than 30 minutes apart form a session.

Sessions are built by merging *partial sessions*, intervals of wallet activity known to contain no inactivity gap.
The transactions in one 30-minute slot form a partial session, as does a stored session. This bounds the number of
partial sessions per wallet per day regardless of volume, and avoids rereading old transactions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit

from marginbook.functions.money import CENTS_TOTAL, total
from marginbook.functions.times import time_bucket
from marginbook.functions.transactions import CREATED, FAILED, SETTLED
from marginbook.scratch import materialize, materialize_measured
from marginbook.storage.table import Snapshot
from marginbook.streaming.replay import replay
from marginbook.streaming.runner import (
    Landing,
    StreamJob,
    build_incremental_job,
    keep_latest,
    open_result_table,
)

GAP_SECONDS = 30 * 60

_WALLET = "walletdetailsid"
_MEASURES = {"transactions": "bigint", "failed": "bigint", "service_fees": CENTS_TOTAL}
_PARTIAL_SESSION_COLUMNS = [_WALLET, "session_start", "session_end", *_MEASURES]


def _to_partial_sessions(df: DataFrame, sign: int = 1) -> DataFrame:
    """Convert each transaction to a partial session. A ``sign`` of -1 negates the measures for a retraction."""
    valid_df = df.dropna(subset=[_WALLET, "time"])
    return valid_df.selectExpr(
        _WALLET, "time", "time", str(sign), f"{sign} * failed", f"{sign} * fee"
    ).toDF(*_PARTIAL_SESSION_COLUMNS)


def _merge_partial_sessions(
    partials_df: DataFrame, group_expr: str, *extra_aggs: str
) -> DataFrame:
    return partials_df.groupBy(_WALLET, expr(group_expr).alias("_by")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(total(name, dtype).alias(name) for name, dtype in _MEASURES.items()),
        *map(expr, extra_aggs),
    )


def _merge_by_time_slot(events_df: DataFrame, *extra_aggs: str) -> DataFrame:
    return _merge_partial_sessions(
        events_df, time_bucket("session_start", GAP_SECONDS), *extra_aggs
    )


def _sessionize(partials_df: DataFrame) -> DataFrame:
    window = Window.partitionBy(_WALLET).orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = expr(
        f"(session_start < reach + INTERVAL {GAP_SECONDS} SECONDS) IS NOT TRUE"
    )
    numbered_df = partials_df.withColumn("reach", previous_max_end).withColumn(
        "session", count_if(is_new_session).over(window)
    )
    return _merge_partial_sessions(numbered_df, "session").select(
        *_PARTIAL_SESSION_COLUMNS
    )


def _update_sessions(result: Snapshot, change: Snapshot) -> Snapshot:
    if not result.exists:
        return result.overwrite(
            _sessionize(_merge_by_time_slot(_to_partial_sessions(change.added())))
        )

    # A correction with the same wallet and timestamp nets out to a delta on the measures. Changing either may split
    # a session, so only wallets with such corrections are rebuilt from their transactions.
    delta_df = _merge_partial_sessions(
        _to_partial_sessions(change.added()).union(
            _to_partial_sessions(change.removed(), -1)
        ),
        "session_start",
    )
    slots_df, metrics = materialize_measured(
        _merge_by_time_slot(delta_df, "any(transactions < 0) AS torn"),
        torn="any(torn)",
        reach=f"string(min(session_start) - INTERVAL {GAP_SECONDS} SECONDS)",
    )
    existing_df = result.rows()
    if not metrics["torn"]:
        existing_df = existing_df.filter(
            col("session_end") > lit(metrics["reach"]).cast("timestamp_ntz")
        )
    wallets_df = slots_df.groupBy(_WALLET).agg(
        F.min("session_start").alias("since"), bool_or("torn").alias("torn")
    )
    is_affected = f"torn OR since < session_end + INTERVAL {GAP_SECONDS} SECONDS"
    stale_df = materialize(
        existing_df.join(wallets_df, _WALLET)
        .filter(is_affected)
        .select(*_PARTIAL_SESSION_COLUMNS)
    )

    partials_df = stale_df.union(slots_df.select(*_PARTIAL_SESSION_COLUMNS))
    if metrics["torn"]:
        rebuild_keys_df = wallets_df.filter("torn").select(_WALLET)
        rebuilt_df = _merge_by_time_slot(
            _to_partial_sessions(
                change.rows().join(materialize(rebuild_keys_df), _WALLET, "left_semi")
            )
        )
        partials_df = partials_df.join(rebuild_keys_df, _WALLET, "left_anti").union(
            rebuilt_df.select(*_PARTIAL_SESSION_COLUMNS)
        )
    return result.replace_keys(
        _sessionize(partials_df), [_WALLET, "session_start"], stale=stale_df
    )


def wallet_sessions_job(landing: Landing, store: str) -> StreamJob:
    """Build a job that maintains wallet sessions with failure counts and service fees from settled transactions."""
    activity_df = landing.stream().selectExpr(
        "id",
        "loaddate",
        _WALLET,
        f"{CREATED} AS time",
        f"int({FAILED}) AS failed",
        f"IF({SETTLED}, service_fees, NULL) AS fee",
    )
    return build_incremental_job(activity_df, store, keep_latest, _update_sessions)


def stream_wallet_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all transactions through the wallet sessions job and return the sessions."""
    return open_result_table(
        spark, replay(spark, source_dir, wallet_sessions_job)
    ).rows()
