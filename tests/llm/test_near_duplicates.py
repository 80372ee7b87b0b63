from collections import Counter

import numpy as np
import pytest

from marginbook.llm.arrays import mix64
from marginbook.llm.bag_minhash import EMPTY, bag_minhash
from marginbook.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    documents,
    replace_random_words,
    brute_force_components,
    preserves_extra_columns,
    make_random_text,
    count_shingles,
    weighted_jaccard,
    words_of,
)


def compute_signatures(weights, trials, **options):
    elements = mix64(np.arange(1, trials * len(weights) + 1, dtype=np.uint64))
    return bag_minhash(
        elements,
        np.tile(weights, trials),
        np.arange(trials + 1) * len(weights),
        64,
        **options,
    )


@pytest.mark.parametrize(
    "one, other, step",
    [
        ([1] * 9 + [0], [0] + [1] * 9, 1),
        ([1], [3], 1),
        ([3, 20, 0, 7], [30, 7, 2, 7], 1),
        ([1_000_000, 5], [700_001, 300_000], 1),
        ([0.25, 1.5], [1.0, 0.75], 1 / 64),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other, step):
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    match_rates = (
        compute_signatures(one, 600, step=step)
        == compute_signatures(other, 600, step=step)
    ).mean(axis=1)
    variance = expected * (1 - expected) / 64
    assert abs(match_rates.mean() - expected) < 4 * (variance / 600) ** 0.5
    assert match_rates.var() == pytest.approx(variance, rel=0.25)


def test_signature_is_independent_of_other_bags_in_batch():
    assert (
        compute_signatures([2, 1, 9], 1)[0] == compute_signatures([2, 1, 9], 3000)[0]
    ).all()
    assert (compute_signatures([0, 0], 2) == EMPTY).all()


def test_clusters_match_brute_force_components(spark):
    texts = [
        replace_random_words(make_random_text(200, seed), edits, edits)
        for seed in range(8)
        for edits in (0, 0, 1, 2, 4, 5, 6, 12)
    ]
    for step in range(6):
        texts.append(replace_random_words(texts[-1], 3, f"chain{step}"))
    repeated_phrase = make_random_text(10, "refrain")
    long_text = make_random_text(30_000, "long")
    texts += [" ".join([repeated_phrase] * repeats) for repeats in (3, 20, 22)]
    texts += [
        texts[0].upper().replace(" ", "\n"),
        None,
        "",
        " ",
        "one",
        "One",
        "one two",
    ]
    bags = [count_shingles(words_of((text or "").lower())) for text in texts]
    expected = brute_force_components(
        bags, lambda left, right: weighted_jaccard(left, right) >= 0.8
    )
    expected += [len(texts), len(texts), len(texts) + 2]
    texts += [
        long_text,
        replace_random_words(long_text, 300, "long"),
        long_text[: len(long_text) // 2] + make_random_text(15_000, "other end"),
    ]

    actual = cluster_near_duplicates(
        documents(spark, list(enumerate(texts)), "class_id")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, cluster_id, expected.count(cluster_id), doc_id != cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def make_edge_case_rows():
    text_a = make_random_text(80, 1)
    text_b = make_random_text(80, 2)
    return [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (5, text_b),
        (None, "alone"),
        (None, "alone"),
        (7, None),
        (8, ""),
    ]


def test_preserves_rows_with_null_or_duplicate_ids(spark):
    actual = cluster_near_duplicates(documents(spark, make_edge_case_rows())).collect()
    assert Counter(map(tuple, actual)) == {
        (5, 5, 3, False): 2,
        (None, 5, 3, True): 1,
        (5, 5, 1, False): 1,
        (None, None, 2, False): 2,
        (7, 7, 2, False): 1,
        (8, 7, 2, True): 1,
    }


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = make_edge_case_rows()
    deduplicated_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter(row[:2] for row in deduplicated_rows) == Counter(
        [rows[0], rows[3], rows[4], rows[6]]
    )
    assert preserves_extra_columns(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
