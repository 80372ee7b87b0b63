"""File-based incremental loading that tolerates concurrent upstream writes and concurrent runs.

A time watermark assumes that rows arrive in ``loaddate`` order. A slow upstream load breaks that assumption: its rows
arrive behind the watermark and are never loaded. This load ignores ``loaddate``. It keeps a manifest of the source
*files* already loaded into the fact table and picks up any others, so it requires an append-only source.
"""

import logging
from collections.abc import Callable
from datetime import datetime
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from marginbook.loads.fact_load import (
    Audit,
    draft_batch,
    apply_partitioning,
    publish_audited,
    rebuild_with_siblings,
)
from marginbook.plans.fact import build_fact
from marginbook.scratch import materialize
from marginbook.sources.catalog import Sources
from marginbook.storage.table import ConcurrentUpdate, Snapshot, open_table

log = logging.getLogger(__name__)


def _load_once(
    table: Snapshot, sources: Sources, clock: datetime, audit: Audit | None
) -> Snapshot:
    file_path = col("_metadata.file_path")
    current_files = materialize(
        sources.transactions.select(file_path.alias("file")).distinct()
    )
    manifest_path = table.properties.get("source_files")
    loaded_files = (
        sources.spark.read.schema(current_files.schema).parquet(
            f"{table.root}/{manifest_path}"
        )
        if manifest_path
        else None
    )

    full_refresh = (
        not manifest_path
        or not loaded_files.join(current_files, "file", "left_anti").isEmpty()
    )
    if full_refresh:
        batch = build_fact(sources, clock)
    elif new_files := [
        row.file
        for row in current_files.join(loaded_files, "file", "left_anti").collect()
    ]:
        # Only the new file paths are collected. Filtering on them prunes all other files from the scan.
        batch = rebuild_with_siblings(sources, clock, file_path.isin(new_files))
    else:
        return table
    manifest_path = f"source-files/{uuid4().hex}"
    current_files.write.parquet(f"{table.root}/{manifest_path}")
    draft = draft_batch(
        apply_partitioning(table, sources.transactions), batch, whole=full_refresh
    )
    return publish_audited(draft.noting(source_files=manifest_path), audit)


def load_arrived_files(
    spark: SparkSession,
    open_sources: Callable[[], Sources],
    target: str,
    clock: datetime,
    max_attempts: int = 3,
    audit: Audit | None = None,
) -> Snapshot:
    """Update the fact table from all current transaction files, also rebuilding the siblings of new rows.

    Files that arrive during the run are left for the next one. If previously loaded files are missing, the source was
    rewritten and the table gets a full refresh. On a conflict with a concurrent run, the load retries from that run's
    snapshot. Each attempt opens the target before the sources, so the sources are never older than the target.
    """
    for _ in range(max_attempts - 1):
        try:
            return _load_once(open_table(spark, target), open_sources(), clock, audit)
        except ConcurrentUpdate as conflict:
            log.warning("%s; starting over", conflict)
    return _load_once(open_table(spark, target), open_sources(), clock, audit)
