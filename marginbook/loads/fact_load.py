"""Scheduled full and incremental loads of the fact table.

The *watermark* is the maximum ``loaddate`` written by a scheduled load. It is published atomically with the data, so
reading it needs no scan and an interrupted run cannot advance it. Corrections write later load dates without
advancing it; otherwise the next load would skip the rows delivered in between.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_distinct, expr, lit

from marginbook.functions.money import total
from marginbook.functions.times import local_time
from marginbook.functions.transactions import COMMITTED, MODIFIED, SETTLED
from marginbook.loads.constraints import (
    FACT_SCHEMA,
    validate_batch_ids,
    find_replaced_rows,
)
from marginbook.operators.joins import null_safe_join, filter_by_keys
from marginbook.operators.sizes import (
    memory_size_expr,
    fits_broadcast,
    is_large,
    is_small,
)
from marginbook.operators.unions import union_by_name
from marginbook.plans.fact import build_fact, split_singletons
from marginbook.plans.terms import filter_sources_to_batch
from marginbook.scratch import materialize, tabulate
from marginbook.sources.catalog import TRANSACTIONS, Sources
from marginbook.storage.schemas import enforce_schema
from marginbook.storage.table import Snapshot, open_table

NO_WATERMARK = datetime(1900, 1, 1)

# Pruned before the siblings are checkpointed. Remove a column from this list if a rule starts reading it.
_COLUMNS_UNUSED_BY_RULES = ("clientdetails", "walletdetailsid", MODIFIED, COMMITTED)

# Write-audit-publish hook, called with the written draft. Raising an exception aborts the publish.
Audit = Callable[[Snapshot], object]


@dataclass(frozen=True)
class LoadResult:
    """The result of a load.

    ``table.added()`` and ``table.removed()`` return the changed rows; ``watermark`` is the one the load started from.
    """

    clock: datetime
    mode: Literal["full", "incremental"]
    watermark: datetime | None
    table: Snapshot

    def report(self) -> DataFrame:
        """Return one row of load metrics: rows added, rows removed and totals of the resulting table."""
        tagged_df = union_by_name(
            self.table.added().selectExpr("true AS added", "txn_key"),
            self.table.removed().selectExpr("true AS removed"),
            self.table.rows().selectExpr("true AS stored", "total_profit"),
        )
        return tagged_df.select(
            expr(local_time(self.clock)).alias("run_clock"),
            lit(self.mode).alias("mode"),
            expr(local_time(self.watermark)).alias("watermark"),
            count("added").alias("batch_rows"),
            count_distinct("txn_key").alias("batch_keys"),
            count("removed").alias("removed_rows"),
            count("stored").alias("target_rows"),
            total("total_profit").alias("target_profit"),
        )


def get_watermark(table: Snapshot) -> datetime:
    """Return the snapshot's watermark in local time. Rows delivered after it are treated as new."""
    return datetime.fromisoformat(
        table.properties.get("watermark", NO_WATERMARK.isoformat())
    )


def has_validated_ids(table: Snapshot) -> bool:
    """Return whether every row in this snapshot has passed primary key validation."""
    return table.properties.get("ids_checked_at") == table.version


def _validate_and_find_replaced_rows(
    seen: Observation, stored: DataFrame, batch: DataFrame
) -> DataFrame:
    validate_batch_ids(batch)
    # Observed metrics may be unavailable if the write produced no files.
    size, row_count = (
        (seen.get["size"], seen.get["count"]) if batch.inputFiles() else (0, 0)
    )
    return find_replaced_rows(stored, batch, size, row_count)


def draft_batch(
    table: Snapshot, batch: DataFrame, *, whole: bool = False, scheduled: bool = True
) -> Snapshot:
    """Write and validate a draft that replaces fact rows by ``txn_key``, or overwrites the table if ``whole`` is set.

    Raises ``ContractViolation`` before any existing row is rewritten if the batch violates the schema or the primary
    key constraint.
    """
    observation = Observation()
    metric_exprs = (
        "max(loaddate) AS stamp",
        f"{memory_size_expr(['txn_key', 'id'])} AS size",
        "count(*) AS count",
    )
    observed_df = enforce_schema(batch, FACT_SCHEMA).observe(
        observation, *map(expr, metric_exprs)
    )
    find_replaced = partial(_validate_and_find_replaced_rows, observation)
    draft = (
        table.overwrite(observed_df)
        if whole
        else table.replace_keys(observed_df, ["txn_key"], search=find_replaced)
    )
    if whole or not table.live_folders:
        validate_batch_ids(draft.added())
    if whole or not table.exists or has_validated_ids(table):
        draft = draft.noting(ids_checked_at=draft.version)
    if not scheduled:
        return draft
    previous_watermark = NO_WATERMARK if whole else get_watermark(table)
    # Spark may optimize away the observation along with an empty shuffle.
    max_loaddate = observation.get["stamp"] if draft.added_folders else None
    return draft.noting(
        watermark=max(
            previous_watermark, max_loaddate or previous_watermark
        ).isoformat()
    )


def publish_audited(draft: Snapshot, audit: Audit | None) -> Snapshot:
    """Publish a draft, unless ``audit`` raises."""
    if audit:
        audit(draft)
    return draft.publish()


def find_siblings(df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Return the transaction rows that share a non-null ``txndetailsid`` with a row in ``df``."""
    return filter_by_keys(
        transactions_df.filter("txndetailsid IS NOT NULL"), df.select("txndetailsid")
    )


def apply_partitioning(table: Snapshot, transactions_df: DataFrame) -> Snapshot:
    """Partition a large fact table by creation date. Redeliveries affect recent dates, so few are rewritten."""
    return (
        replace(table, layout="date_txn_created_key")
        if is_large(transactions_df)
        else table
    )


@dataclass(frozen=True)
class Selection:
    """Transaction rows split by a predicate into matches (``chosen``) and their potential siblings (``others``).

    ``sources`` contains both. For a large selection, singleton rows are moved to ``lone`` so sibling lookups skip them.
    """

    sources: Sources
    chosen: DataFrame
    others: DataFrame
    lone: DataFrame | None = None


def _estimate_details_size(df: DataFrame) -> int:
    """Estimate the in-memory size of the ``txndetailsid`` column. The result is 0 only if ``df`` is empty."""
    return df.selectExpr(memory_size_expr(["txndetailsid"])).first()[0]


def select(sources: Sources, condition: Column, size: int | None = None) -> Selection:
    """Split transactions by ``condition``. ``size`` is the in-memory size of the matching details ids, if known."""
    df = sources.transactions
    is_unmatched = ~condition.eqNullSafe(True)
    if is_small(df) or fits_broadcast(
        size or _estimate_details_size(df.filter(condition))
    ):
        return Selection(sources, df.filter(condition), df.filter(is_unmatched))
    singletons_df, linked_df = split_singletons(
        df.withColumn("_chosen", condition), sources, wanted="_chosen"
    )
    splits = (
        linked_df,
        linked_df.filter("_chosen"),
        linked_df.filter("_chosen IS NOT TRUE"),
        singletons_df,
    )
    linked_df, matched_df, unmatched_df, singletons_df = (
        split_df.drop("_chosen") for split_df in splits
    )
    return Selection(
        sources.having(**{TRANSACTIONS: linked_df}),
        matched_df,
        unmatched_df,
        singletons_df,
    )


def build_batch(
    sources: Sources,
    clock: datetime,
    batch: DataFrame,
    others: DataFrame | None = None,
    lone: DataFrame | None = None,
) -> DataFrame:
    """Build the fact rows for a batch of transactions. Only its siblings are priced, regardless of batch size.

    If ``others`` (all transaction rows outside the batch) is given, the sibling lookup scans only those rows.
    Singleton rows that were split from the sources into ``lone`` are built along with the batch.
    """

    def select_settled(df: DataFrame) -> DataFrame:
        return df.filter(f"{SETTLED} AND txndetailsid IS NOT NULL").drop(
            *_COLUMNS_UNUSED_BY_RULES
        )

    siblings_df = materialize(
        find_siblings(
            batch, select_settled(sources.transactions if others is None else others)
        )
    )
    if others is not None:
        siblings_df = siblings_df.unionByName(select_settled(batch))
    return build_fact(filter_sources_to_batch(siblings_df, sources), clock, batch, lone)


def build_new(
    sources: Sources, clock: datetime, is_new: Column, size: int | None = None
) -> DataFrame:
    """Build the fact rows for the transaction rows matching ``is_new``. See ``select`` for ``size``.

    A build scans its batch many times. Unless ``select`` has already materialized the batch, or the source is small,
    it is materialized first to avoid filtering the full transactions table on every scan.
    """
    selection = select(sources, is_new, size)
    if selection.lone is None and not is_small(sources.transactions):
        selection = replace(selection, chosen=tabulate(selection.chosen))
    return build_batch(
        selection.sources, clock, selection.chosen, selection.others, selection.lone
    )


def rebuild(
    sources: Sources, clock: datetime, ids_df: DataFrame, lone: DataFrame | None = None
) -> DataFrame:
    """Rebuild the fact rows for the given transaction ids from all their deliveries, matching a full build."""
    return build_batch(
        sources,
        clock,
        materialize(filter_by_keys(sources.transactions, ids_df.select("id"))),
        lone=lone,
    )


def rebuild_with_siblings(
    sources: Sources, clock: datetime, is_new: Column, size: int | None = None
) -> DataFrame:
    """Rebuild every transaction whose fact rows may be affected by the rows matching ``is_new``.

    New rows are always rebuilt, so for a large batch only the earlier rows are searched and materialized.
    """
    selection = select(sources, is_new, size)
    affected_ids_df = selection.chosen.select("id").union(
        find_siblings(selection.chosen, selection.others).select("id")
    )
    if selection.lone is None:
        return rebuild(sources, clock, affected_ids_df)
    affected_df = materialize(filter_by_keys(selection.others, affected_ids_df))
    siblings_df = null_safe_join(
        find_siblings(affected_df, selection.others),
        affected_df.select("id").distinct(),
        ["id"],
        "left_anti",
    )
    return build_batch(
        selection.sources,
        clock,
        selection.chosen.unionByName(affected_df),
        siblings_df,
        selection.lone,
    )


def load_fact(
    sources: Sources,
    target_path: str,
    clock: datetime,
    *,
    full_refresh: bool = False,
    revisit_siblings: bool = False,
    audit: Audit | None = None,
    name: str | None = None,
) -> LoadResult:
    """Run a full or incremental load of the fact table at ``target_path``.

    If the table does not exist or ``full_refresh`` is set, all transactions are built. Otherwise, rows delivered after
    the watermark replace the fact rows of their transactions. A late-arriving sibling leaves an already loaded
    transaction stale; ``revisit_siblings`` rebuilds those as well. Rows that are not rebuilt keep the dimension keys,
    terms and clock of the run that wrote them. Once the table has been published with a ``name``, its current rows
    can be queried in SQL by that name.
    """
    table = apply_partitioning(
        open_table(sources.spark, target_path), sources.transactions
    ).named(name)
    if full_refresh or not table.exists:
        draft = draft_batch(table, build_fact(sources, clock), whole=True)
        return LoadResult(clock, "full", None, publish_audited(draft, audit))

    enforce_schema(table.rows(), FACT_SCHEMA)
    watermark = get_watermark(table)
    is_new = expr(f"loaddate > {local_time(watermark)}")
    size = _estimate_details_size(sources.transactions.filter(is_new))
    if not size:
        table.show_by_name()
        return LoadResult(
            clock,
            "incremental",
            watermark,
            replace(table, added_folders=(), removed_folders=()),
        )
    batch = (rebuild_with_siblings if revisit_siblings else build_new)(
        sources, clock, is_new, size
    )
    return LoadResult(
        clock,
        "incremental",
        watermark,
        publish_audited(draft_batch(table, batch), audit),
    )
