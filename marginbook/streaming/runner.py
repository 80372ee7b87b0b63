"""Shared streaming utilities. Each job keeps its checkpoint, state and result under one directory, its *store*."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField

from marginbook.operators.joins import flag_possible_duplicates
from marginbook.operators.latest import latest
from marginbook.operators.sizes import is_small
from marginbook.sources.catalog import (
    SCHEMAS,
    TRANSACTIONS,
    Sources,
    resolve_table_path,
)
from marginbook.storage.schemas import ContractViolation, find_schema_mismatches
from marginbook.storage.table import Snapshot, sync_derived_table, open_table


def _resolve_partition_column(column: StructField) -> Column:
    """Read a column from the file, falling back to a partition directory such as ``txntype=...``.

    Spark fixes a stream's partition columns at startup, when partition directories may not exist yet. Parsing each
    file path works for any layout. Values are decoded twice because they are escaped both in the directory name and
    in the URI.
    """
    encoded_expr = f"replace(regexp_extract(_metadata.file_path, '.*/{column.name}=([^/]*)/'), '+', '%252B')"
    decoded_expr = (
        f"nullif(url_decode(url_decode({encoded_expr})), '__HIVE_DEFAULT_PARTITION__')"
    )
    path_value = when(
        col("_metadata.file_path").contains(f"/{column.name}="),
        expr(decoded_expr).cast(column.dataType),
    )
    return coalesce(column.name, path_value).alias(column.name)


def verify_columns(spark: SparkSession, path: str, table: str) -> None:
    """Validate the first landed file against the declared schema, since missing columns would be read as null."""
    landed_df = (
        spark.read.schema(SCHEMAS[table])
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )
    for (file_path,) in landed_df.select("_metadata.file_path").take(1):
        mismatches = find_schema_mismatches(
            spark.read.parquet(unquote(file_path)).schema,
            landed_df.schema,
            allow_extra=True,
        )
        if mismatches := {
            f"{table}.{name}": reason
            for name, reason in mismatches.items()
            if f"/{name}=" not in file_path
        }:
            raise ContractViolation(mismatches)


@dataclass(frozen=True)
class Landing:
    """Job inputs: Parquet files that land anywhere under ``<folder>/<table>``, plus the ``static`` tables."""

    folder: str
    static: Sources
    max_files_per_batch: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.static.spark

    def stream(self, table: str = TRANSACTIONS) -> DataFrame:
        path = resolve_table_path(self.spark, self.folder, table)
        verify_columns(self.spark, path, table)
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "recursiveFileLookup", "true"
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        df = reader.parquet(path)
        return df.select(*map(_resolve_partition_column, df.schema))


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its ``foreachBatch`` handler."""

    stream: DataFrame
    store: str
    process: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume from its checkpoint with a Spark trigger, e.g. ``processingTime="5 minutes"``."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.store}/checkpoint").start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def commit_batch_once(
    spark: SparkSession,
    root: str,
    batch_id: int,
    apply_batch: Callable[[Snapshot], Snapshot],
) -> Snapshot:
    """Commit a batch idempotently, skipping it if an earlier run committed it but stopped before checkpointing."""
    table = open_table(spark, root)
    if table.properties.get("batch_id", -1) >= batch_id:
        return table
    return apply_batch(table).noting(batch_id=batch_id).publish()


def _get_latest_rows(deliveries: DataFrame) -> DataFrame:
    """Return the latest full row per ID. For large inputs, only rows with possibly duplicate IDs are shuffled."""
    if is_small(deliveries):
        return latest(deliveries)
    flagged_df = flag_possible_duplicates(deliveries, _repeated="id")
    candidates_df, unique_df = (
        flagged_df.filter(cond).drop("_repeated")
        for cond in ("_repeated", "NOT _repeated")
    )
    return latest(candidates_df).unionByName(unique_df)


def keep_latest(state: Snapshot, batch: DataFrame) -> Snapshot:
    """Upsert the latest delivery per ID into the state table. Older deliveries that arrive late are ignored.

    The state is partitioned by load date. Most redeliveries are for recent rows, so a batch rewrites few partitions.
    """
    return replace(state, layout="date(loaddate)").merge(
        batch, ["id"], _get_latest_rows
    )


def build_incremental_job(
    stream_df: DataFrame,
    store: str,
    update_state: Callable[[Snapshot, DataFrame], Snapshot],
    update_result: Callable[[Snapshot, Snapshot], Snapshot],
) -> StreamJob:
    """Build a job that applies each batch to a state table, then propagates that change to the result table.

    State is kept in a table rather than Spark's state store because corrections must retract the superseded row's
    contribution and look up rows by keys other than their ID.
    """
    spark = stream_df.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = commit_batch_once(
            spark, f"{store}/state", batch_id, lambda table: update_state(table, batch)
        )
        sync_derived_table(state, f"{store}/result", update_result)

    return StreamJob(stream_df, store, process_batch)


def open_result_table(spark: SparkSession, store: str) -> Snapshot:
    return open_table(spark, f"{store}/result")
