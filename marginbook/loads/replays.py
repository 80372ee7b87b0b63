"""Jobs that replay a load history against a new target table.

Source rows carry their delivery timestamp, which allows point-in-time views of the sources as of any past run. Each
job runs the real loads over these views, writes to a target in the shared scratch directory, and returns the result
of one load strategy.
"""

from collections import defaultdict
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, expr, lit

from marginbook.functions.hashing import fingerprint
from marginbook.functions.money import CENTS_TOTAL, total
from marginbook.functions.packing import pack_text
from marginbook.functions.times import local_time, truncate_to_month
from marginbook.loads.corrections import (
    backfill_month,
    fact_differences,
    repair_late_wallets,
    undo_load,
)
from marginbook.loads.fact_load import load_fact, get_watermark
from marginbook.loads.summary import refresh_summary
from marginbook.operators.joins import null_safe_join, flag_possible_duplicates
from marginbook.operators.unions import union_by_name
from marginbook.plans.clock import REPORTING_CLOCK, to_load_timestamp
from marginbook.scratch import new_scratch_path
from marginbook.sources.catalog import TRANSACTIONS, Sources
from marginbook.storage.table import Snapshot, open_table

FIRST_CLOCK = datetime(2024, 4, 1)
CORRECTION_CLOCK = datetime(2024, 8, 2)
BACKFILLED_MONTH = date(2024, 3, 1)
WALLETS_LATE_AFTER = datetime(2024, 5, 1)
MONTHLY_CLOCKS = tuple(datetime(2024, month, 1) for month in range(2, 9))


def sources_as_of(sources: Sources, clock: datetime) -> Sources:
    """Return the sources with transactions filtered to those delivered as of ``clock``."""
    return sources.delivered_by(to_load_timestamp(clock), TRANSACTIONS)


def run_initial_load(sources: Sources, clock: datetime = FIRST_CLOCK) -> Snapshot:
    """Run an initial load into a new target as of ``clock`` and return its snapshot."""
    return load_fact(
        sources_as_of(sources, clock), new_scratch_path(sources.spark, "fact"), clock
    ).table


def run_initial_and_incremental_loads(sources: Sources) -> Snapshot:
    """Run an initial load into a new target, then an incremental load against the unfiltered sources."""
    return load_fact(sources, run_initial_load(sources).root, REPORTING_CLOCK).table


def fact_full_build(
    spark: SparkSession, source_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Build the fact table from the twelve sources, publish it, and return the stored rows."""
    return load_fact(
        Sources.from_folder(spark, source_dir), new_scratch_path(spark, "fact"), clock
    ).table.rows()


def fact_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact table after an initial load and an incremental load."""
    return run_initial_and_incremental_loads(
        Sources.from_folder(spark, source_dir)
    ).rows()


def fact_sibling_safe_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact table after an initial load and an incremental load that also rebuilds siblings of new rows."""
    sources = Sources.from_folder(spark, source_dir).delivered_by(
        datetime.max, TRANSACTIONS
    )
    return load_fact(
        sources, run_initial_load(sources).root, REPORTING_CLOCK, revisit_siblings=True
    ).table.rows()


def fact_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fully refresh an incrementally loaded fact table and return the transactions that were missing or different."""
    sources = Sources.from_folder(spark, source_dir)
    incremental_snapshot = run_initial_and_incremental_loads(sources)
    refreshed_snapshot = load_fact(
        sources, incremental_snapshot.root, REPORTING_CLOCK, full_refresh=True
    ).table
    return fact_differences(incremental_snapshot.rows(), refreshed_snapshot.rows())


def fact_backfill_month(
    spark: SparkSession, source_dir: str, month: date = BACKFILLED_MONTH
) -> DataFrame:
    """Return an incrementally loaded fact table after backfilling one month."""
    sources = Sources.from_folder(spark, source_dir)
    return backfill_month(
        sources,
        run_initial_and_incremental_loads(sources).root,
        CORRECTION_CLOCK,
        month,
    ).rows()


def fact_late_wallet_repair(
    spark: SparkSession, source_dir: str, arrived_after: datetime = WALLETS_LATE_AFTER
) -> DataFrame:
    """Build the fact table without the late-arriving wallet dimension rows, then repair it and return the result."""
    sources = Sources.from_folder(spark, source_dir)
    on_time_df = sources["wallets_dimension"].filter(
        f"(loaddate > {local_time(arrived_after)}) IS NOT TRUE"
    )
    snapshot = load_fact(
        sources.having(wallets_dimension=on_time_df),
        new_scratch_path(spark, "fact"),
        REPORTING_CLOCK,
    ).table
    return repair_late_wallets(
        sources, snapshot.root, CORRECTION_CLOCK, arrived_after
    ).rows()


def _interrupt(draft: Snapshot) -> None:
    raise InterruptedError(
        f"stopped with {len(draft.added_folders)} folders written and none published"
    )


def describe_fact(rows: DataFrame) -> DataFrame:
    """Return one row with the fact table's row and key counts, total profit and latest load date.

    Only potentially duplicated keys are shuffled for the distinct counts.
    """

    def count_distinct_expr(column: str) -> str:
        duplicate_flag = f"repeated_{column}"
        return f"count(IF({duplicate_flag}, NULL, {column})) + count(DISTINCT IF({duplicate_flag}, {column}, NULL))"

    return flag_possible_duplicates(
        rows, repeated_txn_key="txn_key", repeated_id="id"
    ).select(
        count("*").alias("fact_rows"),
        expr(count_distinct_expr("txn_key")).alias("transactions"),
        expr(count_distinct_expr("id")).alias("distinct_ids"),
        total("total_profit").alias("total_profit"),
        F.max("loaddate").alias("watermark"),
    )


def fact_load_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate a crash: interrupt an incremental load between write and publish, restart it, then rerun it.

    Returns one row of statistics per stage, as seen by a new reader. Each stage reopens the target and lists its
    files. Data files are immutable, so stages with identical file sets share the same scans.
    """
    target_path = run_initial_load(Sources.from_folder(spark, source_dir)).root
    stats_by_files = {}
    stages_by_files = defaultdict(list)

    def record_stage(stage: str) -> None:
        fact_df = open_table(spark, target_path).rows()
        files = frozenset(fact_df.inputFiles())
        if files not in stats_by_files:
            stats_by_files[files] = describe_fact(fact_df)
        stages_by_files[files].append(stage)

    record_stage("first")
    for stage, audit in (
        ("stopped", _interrupt),
        ("restarted", None),
        ("repeated", None),
    ):
        with suppress(InterruptedError):
            load_fact(
                Sources.from_folder(spark, source_dir),
                target_path,
                REPORTING_CLOCK,
                audit=audit,
            )
        record_stage(stage)
    return union_by_name(
        *(
            stats_by_files[files].select(explode(lit(stages)).alias("stage"), "*")
            for files, stages in stages_by_files.items()
        )
    )


def fact_scheduled_loads(
    spark: SparkSession, source_dir: str, clocks: Sequence[datetime] = MONTHLY_CLOCKS
) -> DataFrame:
    """Run the scheduled load at each time in ``clocks`` and return one row of load metrics per run."""
    sources = Sources.from_folder(spark, source_dir)
    target_path = new_scratch_path(spark, "fact")
    loads = [
        load_fact(sources_as_of(sources, clock), target_path, clock) for clock in clocks
    ]
    return reduce(DataFrame.union, (load.report() for load in loads))


def profit_summary_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the daily profit summary after an initial load and after an incremental load, and return its rows."""
    sources = Sources.from_folder(spark, source_dir)
    summary_path = new_scratch_path(spark, "daily-profit")
    initial_snapshot = run_initial_load(sources)
    refresh_summary(initial_snapshot, summary_path)
    return refresh_summary(
        load_fact(sources, initial_snapshot.root, REPORTING_CLOCK).table, summary_path
    ).rows()


def _hash_rows(rows: DataFrame) -> DataFrame:
    """Compute a 128-bit hash per row, so rows can be compared without shuffling all twenty columns."""
    return rows.selectExpr(
        *(f"{fingerprint(rows.columns, seed)} AS digest_{seed}" for seed in (0, 1))
    )


def fact_roll_back(spark: SparkSession, source_dir: str, load: int = 2) -> DataFrame:
    """Run two loads, roll back one along with its watermark and the summary, repeat the rollback, then reload.

    Returns one row of fact and summary statistics per stage, as seen by a new reader.
    """
    sources = Sources.from_folder(spark, source_dir)
    summary_path = new_scratch_path(spark, "daily-profit")
    initial_snapshot = run_initial_load(sources)
    initial_hashes_df = _hash_rows(initial_snapshot.rows())

    def refresh_and_describe(stage: str, snapshot: Snapshot) -> DataFrame:
        refresh_summary(snapshot, summary_path)
        fact_table = open_table(spark, initial_snapshot.root)
        unchanged_df = null_safe_join(
            _hash_rows(fact_table.rows()),
            initial_hashes_df,
            initial_hashes_df.columns,
            "left_semi",
        )
        return union_by_name(
            fact_table.rows().selectExpr("true AS stored", "txn_key", "total_profit"),
            unchanged_df.selectExpr("true AS original"),
            open_table(spark, summary_path)
            .rows()
            .selectExpr("true AS summed", "profit"),
        ).select(
            lit(stage).alias("stage"),
            count("stored").alias("fact_rows"),
            count_distinct("txn_key").alias("transactions"),
            count("original").alias("first_rows"),
            total("total_profit").alias("total_profit"),
            expr(local_time(get_watermark(fact_table))).alias("watermark"),
            count("summed").alias("summary_rows"),
            total("profit").alias("summary_profit"),
        )

    return union_by_name(
        refresh_and_describe("first", initial_snapshot),
        refresh_and_describe(
            "second", load_fact(sources, initial_snapshot.root, REPORTING_CLOCK).table
        ),
        refresh_and_describe("undone", undo_load(spark, initial_snapshot.root, load)),
        refresh_and_describe(
            "undone_again", undo_load(spark, initial_snapshot.root, load)
        ),
        refresh_and_describe(
            "reloaded",
            load_fact(sources, initial_snapshot.root, CORRECTION_CLOCK).table,
        ),
    )


def fact_sql_by_name(
    spark: SparkSession, source_dir: str, name: str = "transactions_fact"
) -> DataFrame:
    """Query the fact table by name after an initial load, then just before and after a second load is published."""
    sources = Sources.from_folder(spark, source_dir)
    target_path = new_scratch_path(spark, "fact")
    stage_dfs = []

    def record_stage(stage: str) -> None:
        # The FILTER clause makes Spark aggregate the distinct keys separately, so the sums are not shuffled with them.
        query = f"""
            SELECT '{stage}' AS stage, date_txn_created_key, loaddate, count(*) AS fact_rows,
                   count(DISTINCT {pack_text("txn_key")}) FILTER (WHERE txn_key IS NOT NULL) AS transactions,
                   CAST(sum(total_profit) AS {CENTS_TOTAL}) AS total_profit
            FROM {name} GROUP BY date_txn_created_key, loaddate"""
        stage_dfs.append(spark.sql(query))

    load_fact(sources_as_of(sources, FIRST_CLOCK), target_path, FIRST_CLOCK, name=name)
    record_stage("first")
    second_load = load_fact(
        sources,
        target_path,
        REPORTING_CLOCK,
        audit=lambda draft: record_stage("pending"),
    )
    if not second_load.table.added_folders:
        record_stage("pending")
    record_stage("second")
    return union_by_name(*stage_dfs)


def transactions_keyed_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the transactions into a new table in monthly batches, using delete+insert on ``id``."""
    delivered_df = Sources.from_folder(spark, source_dir).transactions.filter(
        "loaddate IS NOT NULL"
    )
    months_df = delivered_df.selectExpr(
        f"{truncate_to_month('loaddate')} AS start"
    ).distinct()
    table = (
        open_table(spark, new_scratch_path(spark, "transactions"))
        .overwrite(delivered_df.limit(0))
        .publish()
    )
    for start, end in sorted(
        months_df.selectExpr("start", "add_months(start, 1)").collect()
    ):
        batch_df = delivered_df.filter(
            f"loaddate >= {local_time(start)} AND loaddate < {local_time(end)}"
        )
        table = table.replace_keys(batch_df, ["id"]).publish()
    return table.rows().select(
        "id", "loaddate", "txntype", "transactionstatus", "isreversedflag", "txn_amount"
    )
