"""Rolling seven-day transaction volume per business client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from marginbook.functions.money import total
from marginbook.functions.transactions import CLIENT_ID, CREATED, SETTLED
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

PERIOD_DAYS = 7

_PERIOD = ["clientid", "period_start"]
_PERIODS_OF_DAY = f"explode(sequence(day - {PERIOD_DAYS - 1}, day)) AS period_start"
_PERIODS_PER_TASK = 500_000


def aggregate_period_volumes(activity_df: DataFrame, tasks: int) -> DataFrame:
    """Aggregate transaction count, distinct wallets and amount per client and period, using ``tasks`` partitions.

    A wallet is counted only on its first active day in a period, that is, when the gap since its previous active day
    (``pause``) extends before the period start. This makes every measure additive, so only daily totals need to be
    exploded into periods.
    """
    previous_day_expr = (
        "lag(day) OVER (PARTITION BY clientid, walletdetailsid ORDER BY day)"
    )
    sum_exprs = (
        total("transactions", "bigint").alias("transactions"),
        total("amount").alias("amount"),
    )
    return (
        activity_df.groupBy("clientid", "walletdetailsid", "day")
        .agg(count("*").alias("transactions"), total("txn_amount").alias("amount"))
        .withColumn(
            "pause", expr(f"least(datediff(day, {previous_day_expr}), {PERIOD_DAYS})")
        )
        .groupBy("clientid", "day", "pause")
        .agg(count("walletdetailsid").alias("wallets"), *sum_exprs)
        .repartition(tasks, "clientid")
        .selectExpr("*", _PERIODS_OF_DAY)
        .groupBy(*_PERIOD)
        .agg(
            total(
                "IF(datediff(day, period_start) < pause, wallets, 0)", "bigint"
            ).alias("wallets"),
            *sum_exprs,
        )
        .select(*_PERIOD, "transactions", "wallets", "amount")
    )


def client_volume_job(landing: Landing, store: str) -> StreamJob:
    """Build a job that maintains settled volume per current client over seven-day windows starting each midnight.

    Distinct wallet counts cannot be corrected by subtraction, so each batch recomputes the affected periods, reading
    only the days they cover from the state table.
    """
    activity_df = landing.stream().selectExpr(
        "id",
        "loaddate",
        f"IF({SETTLED}, {CLIENT_ID}, NULL) AS clientid",
        f"date({CREATED}) AS day",
        "walletdetailsid",
        "txn_amount",
    )

    def update_volumes(result: Snapshot, change: Snapshot) -> Snapshot:
        changed_df = (
            change.added()
            .union(change.removed())
            .select("clientid", "day")
            .dropna()
            .distinct()
        )
        affected_df, metrics = materialize_measured(
            changed_df.join(
                landing.static.current("clients_dimension"), "clientid", "left_semi"
            ),
            first=f"min(day) - {PERIOD_DAYS - 1}",
            last=f"max(day) + {PERIOD_DAYS - 1}",
            periods=f"count(*) * {PERIOD_DAYS}",
        )
        tasks = max(
            landing.spark.sparkContext.defaultParallelism,
            metrics["periods"] // _PERIODS_PER_TASK,
        )
        periods_df = materialize(
            affected_df.repartition(tasks, "clientid")
            .selectExpr("clientid", _PERIODS_OF_DAY)
            .distinct()
        )
        in_range_df = change.rows().filter(
            col("day").between(metrics["first"], metrics["last"])
        )
        volumes_df = aggregate_period_volumes(
            in_range_df.join(affected_df, "clientid", "left_semi"), tasks
        )
        return result.replace_keys(
            volumes_df.join(periods_df, _PERIOD, "left_semi"), _PERIOD, stale=periods_df
        )

    return build_incremental_job(activity_df, store, keep_latest, update_volumes)


def stream_client_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all transactions through the client volume job and return the volume per client and period."""
    return open_result_table(spark, replay(spark, source_dir, client_volume_job)).rows()
