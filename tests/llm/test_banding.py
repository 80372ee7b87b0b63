import random

import pytest

from marginbook.llm import banding
from marginbook.llm.banding import Banding, find_collisions, cluster_similar_items
from tests.llm.support import brute_force_components, table


def test_tuning_picks_most_selective_banding_that_meets_recall():
    tuned = Banding.tuned(0.8, 0.9999, 128)
    assert tuned == Banding(bands=24, rows=5)
    assert (
        tuned.collision_chance(0.8)
        >= 0.9999
        > Banding(128 // 6, 6).collision_chance(0.8)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 0.999, 8)


def cluster_single_bucket(spark, shingle_sets):
    rows = [(item, [1], sorted(shingles)) for item, shingles in enumerate(shingle_sets)]
    items_df = table(
        spark, "item long, buckets array<long>, shingles array<long>", rows
    )
    assignments = cluster_similar_items(
        find_collisions(items_df), items_df.select("item", "shingles"), 0.8
    ).collect()
    assert len(assignments) == len(dict(assignments))
    labels = [dict(assignments).get(item, item) for item in range(len(shingle_sets))]
    return [labels.index(label) for label in labels]


def test_clusters_match_brute_force_when_bucket_hub_has_no_matches(spark):
    rng = random.Random(3)
    shingle_sets = [
        {99},
        *({*rng.sample(range(22), rng.randint(12, 16))} for _ in range(220)),
    ]
    expected = brute_force_components(
        shingle_sets, lambda left, right: 5 * len(left & right) >= 4 * len(left | right)
    )
    assert 20 < len(set(expected)) < 200
    assert cluster_single_bucket(spark, shingle_sets) == expected


def test_large_bucket_needs_few_comparisons_per_item(spark, monkeypatch):
    verify, pair_dfs = banding._verified, []
    monkeypatch.setattr(
        banding,
        "_verified",
        lambda *args: pair_dfs.append(verify(*args)) or pair_dfs[-1],
    )
    # All items share 40 shingles, so two are similar if they have at most ten unique shingles in total.
    unique_counts = [15 - item % 15 for item in range(900)]
    shingle_sets = [
        {*range(40), *range(100 * (item + 1), 100 * (item + 1) + count)}
        for item, count in enumerate(unique_counts)
    ]
    assert cluster_single_bucket(spark, shingle_sets) == [
        6 if count <= 9 else item for item, count in enumerate(unique_counts)
    ]
    assert sum(pairs_df.count() for pairs_df in pair_dfs) < 2 * len(shingle_sets)
