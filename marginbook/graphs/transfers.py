"""Wallet-to-wallet transfer graph analytics: hop distance from payroll wallets and PageRank.

A transfer pairs a settled sending leg with a settled receiving leg that has the same reference and a different wallet.
A reference with many senders and many receivers represents their Cartesian product. Such a high-fanout reference is
never expanded into edges; it is kept as a *hub* that aggregates values from its senders and passes them to its receivers.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from marginbook.functions.transactions import (
    PAYROLL_DEPOSIT,
    SETTLED,
    TRANSFER_RECEIVED,
    TRANSFER_SENT,
)
from marginbook.operators.joins import (
    broadcast_if_fits,
    memory_size_expr,
    null_safe_join,
)
from marginbook.operators.latest import latest
from marginbook.operators.unions import union_by_name
from marginbook.scratch import materialize, materialize_measured, materialize_step
from marginbook.sources.catalog import Sources

# A reference is a hub if both sides have more wallets than this, which caps the edge count at this multiple of the legs.
HUB_THRESHOLD = 4

_HOPS_PER_CHECKPOINT = 8
_REFERENCE = ["transactionreference"]


@dataclass(frozen=True)
class TransferGraph:
    """Weighted ``edges`` (wallet, receiver, transfers) and per-wallet ``hub_legs`` (``None`` if there are no hubs)."""

    edges: DataFrame
    hub_legs: DataFrame | None


def wallet_activity(transactions: DataFrame) -> DataFrame:
    """Return the settled transactions with a non-null wallet ID."""
    columns = ("walletdetailsid AS wallet", "txntype", *_REFERENCE)
    return latest(
        transactions, *columns, where=f"{SETTLED} AND walletdetailsid IS NOT NULL"
    )


def transfer_graph(activity: DataFrame) -> TransferGraph:
    legs = materialize(
        activity.filter(
            f"({TRANSFER_SENT} OR {TRANSFER_RECEIVED}) AND transactionreference IS NOT NULL"
        )
        .groupBy(*_REFERENCE, "wallet")
        .agg(
            expr(f"count_if({TRANSFER_SENT}) AS sends"),
            expr(f"count_if({TRANSFER_RECEIVED}) AS receipts"),
        )
    )
    reference_stats = legs.groupBy(*_REFERENCE).agg(
        expr(
            f"least(count_if(sends > 0), count_if(receipts > 0)) > {HUB_THRESHOLD} AS crowded"
        ),
        F.sum("sends").alias("all_sends"),
        F.sum("receipts").alias("all_receipts"),
    )
    hubs, metrics = materialize_measured(
        reference_stats.filter("crowded"), hubs="count(*)"
    )
    hub_legs = None
    if metrics["hubs"]:
        hub_legs = materialize(legs.join(hubs, _REFERENCE))
        legs = materialize(legs.join(hubs, _REFERENCE, "left_anti"))

    senders = legs.filter("sends > 0").select(*_REFERENCE, "wallet", "sends")
    receivers = legs.filter("receipts > 0").selectExpr(
        *_REFERENCE, "wallet AS receiver", "receipts"
    )
    edges = (
        senders.join(receivers, _REFERENCE)
        .filter("wallet != receiver")
        .groupBy("wallet", "receiver")
        .agg(expr("sum(sends * receipts) AS transfers"))
    )
    return TransferGraph(materialize(edges), hub_legs)


def _expand_frontier(graph: TransferGraph, frontier: DataFrame) -> DataFrame:
    candidates = graph.edges.join(frontier, "wallet").selectExpr(
        "receiver AS wallet", "source_wallet"
    )
    min_source = F.min("source_wallet").alias("source_wallet")
    if graph.hub_legs is not None:
        reached_hubs = (
            graph.hub_legs.filter("sends > 0")
            .join(frontier, "wallet")
            .groupBy(*_REFERENCE)
            .agg(min_source)
        )
        hub_receivers = null_safe_join(
            graph.hub_legs.filter("receipts > 0"), reached_hubs, _REFERENCE
        )
        candidates = candidates.union(hub_receivers.select(*candidates.columns))
    return candidates.groupBy("wallet").agg(min_source)


def payroll_reach(transactions: DataFrame) -> DataFrame:
    """Return each active wallet's nearest payroll wallet (lowest ID on ties) and its distance in ``hops``.

    Runs a multi-source breadth-first search from all payroll wallets until the frontier is empty.
    """
    activity = materialize(wallet_activity(transactions).drop("id"))
    graph = transfer_graph(activity)
    payroll_wallets = (
        activity.filter(PAYROLL_DEPOSIT)
        .selectExpr("wallet", "wallet AS source_wallet")
        .distinct()
    )

    hops = 0
    size_expr = memory_size_expr(payroll_wallets.columns)
    frontier, metrics = materialize_measured(payroll_wallets, size=size_expr)
    visited = frontier.withColumn("hops", lit(hops))
    while metrics["size"]:
        hops += 1
        unvisited = _expand_frontier(
            graph, broadcast_if_fits(frontier, metrics["size"])
        ).join(visited, "wallet", "left_anti")
        frontier, metrics = materialize_step(unvisited, hops, size=size_expr)
        visited = visited.union(frontier.withColumn("hops", lit(hops)))
        if hops % _HOPS_PER_CHECKPOINT == 0:
            visited = materialize(visited.hint("rebalance"))
    wallets = activity.select("wallet").distinct()
    return wallets.join(visited, "wallet", "left").selectExpr(
        "wallet AS walletdetailsid", "hops", "source_wallet"
    )


def _degrees(graph: TransferGraph) -> DataFrame:
    unpivot_expr = "stack(2, wallet, transfers, 0L, receiver, 0L, transfers)"
    endpoints = graph.edges.selectExpr(f"{unpivot_expr} AS (wallet, sent, received)")
    if graph.hub_legs is not None:
        endpoints = endpoints.union(
            graph.hub_legs.selectExpr(
                "wallet",
                "sends * (all_receipts - receipts)",
                "receipts * (all_sends - sends)",
            )
        )
    return endpoints.groupBy("wallet").agg(
        F.sum("sent").alias("sent"), F.sum("received").alias("received")
    )


def _inflows(graph: TransferGraph, shares: DataFrame) -> DataFrame:
    """Return each wallet's incoming rank contributions, where every transfer contributes its sender's ``share``."""
    contributions = graph.edges.join(shares, "wallet").selectExpr(
        "receiver AS wallet", "transfers * share AS inflow"
    )
    if graph.hub_legs is not None:
        legs = graph.hub_legs.join(shares, "wallet", "left").selectExpr(
            "*", "sends * zeroifnull(share) AS own"
        )
        hub_totals = legs.groupBy(*_REFERENCE).agg(F.sum("own").alias("pool"))
        contributions = contributions.union(
            null_safe_join(legs, hub_totals, _REFERENCE).selectExpr(
                "wallet", "receipts * (pool - own)"
            )
        )
    return contributions


def wallet_rank(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank and the sent and received transfer counts of every wallet involved in a transfer.

    Only the inflow term of each score is stored. Scores sum to 1, and the remaining mass (teleportation plus
    dangling wallets with no outgoing transfers) is uniform across wallets, so it is added when the score is read.
    """
    graph = transfer_graph(wallet_activity(transactions))
    degrees, graph_metrics = materialize_measured(
        _degrees(graph).withColumn("inflow", lit(0.0)),
        wallets="count(*)",
        size=memory_size_expr(["wallet", "inflow"]),
    )

    def score_expr(total_inflow: float) -> str:
        return f"({damping!r}D * inflow + {(1 - damping * total_inflow) / max(graph_metrics['wallets'], 1)!r}D)"

    state, total_inflow = degrees, 0.0
    sum_exprs = [F.sum(name).alias(name) for name in ("sent", "received", "inflow")]
    for iteration in range(1, iterations + 1):
        shares = state.filter("sent > 0").selectExpr(
            "wallet", f"{score_expr(total_inflow)} / sent AS share"
        )
        inflows = _inflows(graph, broadcast_if_fits(shares, graph_metrics["size"]))
        next_state = union_by_name(degrees, inflows).groupBy("wallet").agg(*sum_exprs)
        state, iteration_metrics = materialize_step(
            next_state, iteration, inflow="sum(inflow)"
        )
        total_inflow = iteration_metrics["inflow"] or 0.0
    return state.selectExpr(
        "wallet AS walletdetailsid",
        "sent",
        "received",
        f"{score_expr(total_inflow)} AS score",
    )


def payroll_transfer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each wallet's distance, in transfers, from the nearest payroll wallet."""
    return payroll_reach(Sources.from_folder(spark, source_dir).transactions)


def transfer_wallet_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score wallets by PageRank over the transfer graph."""
    return wallet_rank(Sources.from_folder(spark, source_dir).transactions)
