"""Cluster similar items from MinHash signatures using LSH banding, exact verification and connected components.

Items that match in a band share a *bucket*. A skewed bucket may hold a large fraction of all items, so these steps
avoid an all-pairs comparison without losing any links between its members:

1. Verify each member against the bucket's representative, its *hub*. If all members match, the bucket is resolved.
2. Apply an exact prefix filter (Xiao et al., "Efficient similarity joins for near duplicate detection", WWW 2008) to
   the members of unresolved buckets. It prunes items that only share a common passage and selects the most likely
   match for each remaining item.
3. Of the remaining pairs that pass the filter, generate and verify only those that span different components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr

from marginbook.llm.arrays import random_at, to_list_array
from marginbook.llm.components import connected_components, assign_component
from marginbook.llm.tables import stored
from marginbook.operators.joins import null_safe_join


@dataclass(frozen=True)
class Banding:
    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, signatures: np.ndarray) -> pa.ListArray:
        """Return one bucket hash per band for each row of ``signatures``."""
        slot_hashes = random_at(
            signatures.astype(np.uint64), np.arange(1, self.hashes + 1)
        )
        return to_list_array(
            slot_hashes.reshape(-1, self.rows).sum(axis=1),
            np.arange(len(signatures) + 1) * self.bands,
        )


def find_collisions(item_buckets: DataFrame) -> DataFrame:
    """Return each ``item`` of every multi-item ``bucket``, with the bucket's ``hub`` and size (``crowd``).

    ``item_buckets`` must have ``item`` and ``buckets`` columns, and may contain duplicate items.
    """
    members = stored(item_buckets.select("item", "buckets").dropDuplicates(["item"]))
    members = members.select("item", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("item").alias("hub"), count("*").alias("crowd")
    )
    return stored(null_safe_join(members, bucket_stats.filter("crowd > 1"), ["bucket"]))


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Deduplicate ``pairs`` and flag as ``linked`` those whose Jaccard similarity meets ``threshold``.

    The shingle sets for ``a`` are shuffled only once.
    """
    with_b_set = null_safe_join(pairs.distinct(), sets.toDF("b", "of_b"), ["b"])
    with_both_sets = null_safe_join(with_b_set, sets.toDF("a", "of_a"), ["a"])
    linked_expr = _meets_threshold(
        "size(array_intersect(of_a, of_b))", "size(of_a) + size(of_b)", threshold
    )
    return stored(with_both_sets.selectExpr(*pairs.columns, f"{linked_expr} AS linked"))


def _meets_threshold(overlap: str, total_size: str, threshold: float) -> str:
    """Build an exact-decimal SQL predicate for the Jaccard threshold from two sets' overlap and summed sizes."""
    return f"(1 + {threshold}BD) * ({overlap}) >= {threshold}BD * ({total_size})"


def _unresolved_sets(
    collisions: DataFrame, verified_pairs: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return the sets of items in buckets where some pair is neither verified nor connected through the hub.

    ``neighbours`` sums the sizes of an item's unresolved buckets. More similar items share more buckets, so count more.
    """
    large_bucket_members = collisions.filter("crowd > 2")
    hub_mismatches = verified_pairs.filter("NOT linked").selectExpr(
        "a AS hub", "b AS item"
    )
    unresolved_buckets = (
        null_safe_join(
            large_bucket_members, hub_mismatches, ["hub", "item"], "left_semi"
        )
        .select("bucket")
        .distinct()
    )
    by_item = null_safe_join(
        large_bucket_members, unresolved_buckets, ["bucket"], "left_semi"
    ).groupBy("item")
    return null_safe_join(
        sets, by_item.agg(F.sum("crowd").alias("neighbours")), ["item"]
    )


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each ``item`` and its ``size`` by every ``token`` that could be the rarest it shares with a similar item.

    A token represents all shingles that occur in exactly the same items. ``reach`` counts the item's shingles in that
    token and in more frequent ones, giving an upper bound on its overlap with any item that shares no rarer token.
    """
    item_shingles = stored(sets).selectExpr(
        "item", "neighbours", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    tokens = item_shingles.groupBy("shingle").agg(
        expr("count(*) AS holders"), expr("bit_xor(xxhash64(item)) AS token")
    )
    shared_shingles = null_safe_join(
        item_shingles, tokens.filter("holders > 1"), ["shingle"]
    )
    frequency_window = Window.partitionBy("item").orderBy(desc("holders"), "token")
    return stored(
        shared_shingles.groupBy("item", "neighbours", "size", "holders", "token")
        .count()
        .select(
            "item",
            "neighbours",
            "size",
            "token",
            F.sum("count").over(frequency_window).alias("reach"),
        )
        .filter(f"reach >= {threshold}BD * size")
    )


def _smaller_side_prefixes(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return the ``prefixes`` eligible as the smaller side of a similar pair, with non-key columns prefixed ``a_``."""
    eligible = prefixes.filter(_meets_threshold("reach", "2 * size", threshold))
    return eligible.withColumnsRenamed(
        {name: f"a_{name}" for name in eligible.columns if name != "token"}
    )


def _positional_filter(threshold: float) -> str:
    return _meets_threshold("least(reach, a_reach)", "size + a_size", threshold)


def _priority_candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Pair each token's items with the one that has the most neighbours, breaking ties by fewest rarer shingles.

    Among edited copies this selects the original, which matches many copies that do not match each other.
    """
    best_expr = (
        "max(struct(a_neighbours, a_reach - a_size, a_item, a_size, a_reach)) AS best"
    )
    representatives = (
        _smaller_side_prefixes(prefixes, threshold)
        .groupBy("token")
        .agg(expr(best_expr))
        .select("token", "best.*")
    )
    pairs = null_safe_join(prefixes, representatives, ["token"]).filter(
        f"item != a_item AND {_positional_filter(threshold)}"
    )
    return pairs.selectExpr("a_item AS a", "item AS b")


def _remaining_candidate_pairs(
    labelled_prefixes: DataFrame, threshold: float
) -> DataFrame:
    """Return all candidate pairs whose items belong to different components.

    Items with the same token, size, reach and leader are filtered as a group before being expanded into pairs.
    """
    smaller_side = _smaller_side_prefixes(labelled_prefixes, threshold)
    join_keys = ["token", "a_size", "a_reach", "a_leader"]
    candidates = null_safe_join(
        labelled_prefixes, smaller_side.select(*join_keys).distinct(), ["token"]
    ).filter(
        f"leader != a_leader AND size >= a_size AND {_positional_filter(threshold)}"
    )
    return null_safe_join(candidates, smaller_side, join_keys).selectExpr(
        "a_item AS a", "item AS b", "a_leader", "leader"
    )


def cluster_similar_items(
    collisions: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Map each ``item`` to its ``leader``, the minimum item in its connected component. Leaders themselves are omitted.

    ``collisions`` is the output of ``find_collisions``. ``sets`` has one row per colliding ``item``, with its distinct
    ``shingles``. Two items are linked if their exact Jaccard similarity is at least ``threshold``.
    """
    verified_pairs = _verified(
        collisions.filter("item != hub").selectExpr("hub AS a", "item AS b"),
        sets,
        threshold,
    )
    prefixes = _build_prefix_index(
        _unresolved_sets(collisions, verified_pairs, sets), threshold
    )
    verified_pairs = verified_pairs.union(
        _verified(_priority_candidate_pairs(prefixes, threshold), sets, threshold)
    )
    components = stored(connected_components(verified_pairs.filter("linked")))

    cross_component_pairs = _verified(
        _remaining_candidate_pairs(
            stored(assign_component(prefixes, "item", components)), threshold
        ),
        sets,
        threshold,
    )
    merged = stored(
        connected_components(
            cross_component_pairs.filter("linked").selectExpr(
                "a_leader AS a", "leader AS b"
            )
        )
    )
    # Take merged leaders only from ``merged``, since some were singletons and are missing from ``components``.
    assignments = assign_component(
        components.filter("item != leader"), "leader", merged
    ).union(merged.filter("item != leader"))
    return stored(assignments)
