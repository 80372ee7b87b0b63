"""Transaction file ingestion and open transaction tracking."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from marginbook.functions.times import local_time, seconds_between
from marginbook.functions.transactions import CLIENT_ID, CREATED, OPEN
from marginbook.scratch import materialize
from marginbook.storage.table import Snapshot, open_table
from marginbook.streaming.replay import replay
from marginbook.streaming.runner import (
    Landing,
    StreamJob,
    commit_batch_once,
    open_result_table,
)

_DELIVERY_KEY = ["id", "loaddate"]

# Maps each required column to its quarantine reason. The first null column determines the reason.
_REQUIRED_COLUMNS = {
    "loaddate": "no_loaddate",
    "txndetailsid": "no_details_id",
    "txntype": "no_type",
    "transactionstatus": "no_status",
    CREATED: "no_created_time",
}


def intake_job(landing: Landing, store: str) -> StreamJob:
    """Build a job that deduplicates deliveries and appends them to ``accepted`` or ``quarantine``.

    Rows that a load would skip or fail to key are quarantined. The two tables are the job's only state: each batch
    checks the files for its own load dates for duplicates, so reprocessing a batch is idempotent.
    """
    when_clauses = " ".join(
        f"WHEN {column} IS NULL THEN '{outcome}'"
        for column, outcome in _REQUIRED_COLUMNS.items()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = materialize(batch_df.dropDuplicates(_DELIVERY_KEY)).withColumn(
            "outcome", expr(f"CASE {when_clauses} END")
        )
        accepted_df = df.filter("outcome IS NULL").drop("outcome")
        quarantined_df = df.filter("outcome IS NOT NULL")
        for table_name, deliveries_df in (
            ("accepted", accepted_df),
            ("quarantine", quarantined_df),
        ):
            open_table(landing.spark, f"{store}/{table_name}").append_new(
                deliveries_df, _DELIVERY_KEY
            ).publish()

    return StreamJob(landing.stream(), store, process_batch)


def intake_outcomes(spark: SparkSession, store: str) -> DataFrame:
    """Return every ingested delivery with its outcome: ``accepted`` or the quarantine reason."""
    accepted_df = (
        open_table(spark, f"{store}/accepted")
        .rows()
        .withColumn("outcome", lit("accepted"))
    )
    outcomes_df = accepted_df.unionByName(
        open_table(spark, f"{store}/quarantine").rows()
    )
    return outcomes_df.selectExpr(
        "id", "loaddate", "outcome", f"{CLIENT_ID} AS clientid"
    )


def open_transactions_job(landing: Landing, store: str) -> StreamJob:
    """Build a job that maintains a table of transactions whose latest delivery is still pending.

    Transactions are only looked up by ID, so this job uses Spark's state store. Closed transactions keep no payload.
    The set of load dates per transaction distinguishes new deliveries from duplicates.
    """
    pending_expr = f"IF({OPEN}, struct(txntype, transactionstatus, txn_amount, {CREATED}), NULL) AS pending"
    state_df = (
        landing.stream()
        .selectExpr(*_DELIVERY_KEY, pending_expr)
        .groupBy("id")
        .agg(
            expr("max_by(pending, struct(loaddate)) AS pending"),
            expr("bigint(size(collect_set(struct(loaddate)))) AS deliveries"),
            count("*").alias("arrivals"),
            F.min("loaddate").alias("first_loaddate"),
            F.max("loaddate").alias("last_loaddate"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = materialize(batch_df)

        def upsert_open_transactions(table: Snapshot) -> Snapshot:
            open_df = changed_df.filter("pending IS NOT NULL").select(
                "id", "pending.*", "deliveries", "first_loaddate"
            )
            draft = table.replace_keys(
                open_df.hint("rebalance"),
                ["id"],
                stale=changed_df.filter("arrivals > 1"),
            )
            load_dates = (
                table.properties.get("last_load"),
                changed_df.selectExpr("string(max(last_loaddate))").first()[0],
            )
            return draft.noting(last_load=max(filter(None, load_dates), default=None))

        commit_batch_once(
            landing.spark, f"{store}/result", batch_id, upsert_open_transactions
        )

    return StreamJob(state_df, store, process_batch, output_mode="update")


def open_transactions(spark: SparkSession, store: str) -> DataFrame:
    """Return the open transactions with their age in hours as of the latest load."""
    table = open_result_table(spark, store)
    last_load = table.properties["last_load"]
    as_of = local_time(datetime.fromisoformat(last_load) if last_load else None)
    open_hours = expr(f"bigint(floor(floor({seconds_between(CREATED, as_of)}) / 3600))")
    return table.rows().withColumn("open_hours", open_hours).drop(CREATED)


def stream_transaction_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all transactions through the intake job and return the outcome of each delivery."""
    return intake_outcomes(spark, replay(spark, source_dir, intake_job))


def stream_open_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all transactions and return those that are still pending."""
    return open_transactions(spark, replay(spark, source_dir, open_transactions_job))
