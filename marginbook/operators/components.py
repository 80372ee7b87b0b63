"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration merges
every node into the member of its neighbourhood with the smallest hash and drops the resulting self-loops. The graph
shrinks by a constant factor in expectation, so the iteration count is logarithmic even for long chains, and fully
contracted components need no further work. Only aggregates and joins are used; no task collects a neighbourhood.

Most graphs here are stars whose hub is the ``a`` of every edge. The first iteration therefore picks the smallest
``a`` instead of the smallest hash, which fully contracts a star of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from marginbook.operators.joins import null_safe_join
from marginbook.scratch import materialize, materialize_step


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    incident_edges = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
    min_hash_expr = f"min(least(struct(xxhash64({seed}, a), a AS node), struct(xxhash64({seed}, b), b AS node)))"
    return incident_edges.groupBy("node").agg(
        expr(f"{min_hash_expr}.node" if seed else "min(a)").alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    labelled_edges = edges.join(representatives.toDF("a", "x"), "a").join(
        representatives.toDF("b", "y"), "b"
    )
    return (
        labelled_edges.filter("x != y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a ``leader`` that identifies its component."""
    edges = materialize(edges)
    mappings = []
    while True:
        mappings.append(materialize(_select_representatives(edges, seed=len(mappings))))
        edges, metrics = materialize_step(
            _contract_edges(edges, mappings[-1]), len(mappings), edges="count(*)"
        )
        if not metrics["edges"]:
            break

    labels = mappings.pop()
    for representatives in reversed(mappings):
        joined = representatives.join(labels.toDF("leader", "final"), "leader", "left")
        labels = joined.selectExpr("node", "coalesce(final, leader) AS leader")
    return labels


def group_by_links(memberships: DataFrame) -> DataFrame:
    """Group ``member`` values that share a ``link``, directly or transitively. Null links are ignored.

    Returns ``member``, ``group_id`` (the smallest member) and ``group_size`` for every distinct member. Each
    member is connected to its link's smallest member rather than to all the others, so the edge count stays
    linear even for a link with many members.
    """
    linked = memberships.filter("link IS NOT NULL")
    hubs = (
        linked.groupBy("link")
        .agg(F.min("member").alias("a"), F.max("member").alias("last"))
        .filter("a != last")
    )
    edges = (
        null_safe_join(linked, hubs, ["link"])
        .filter("a != member")
        .selectExpr("a", "member AS b")
        .distinct()
    )

    labels = materialize(connected_components(edges))
    groups = labels.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    member_groups = null_safe_join(labels, groups, ["leader"]).withColumnRenamed(
        "node", "member"
    )
    return (
        memberships.select("member")
        .distinct()
        .join(member_groups, "member", "left")
        .selectExpr(
            "member",
            "coalesce(group_id, member) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
