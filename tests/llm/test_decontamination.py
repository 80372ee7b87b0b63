import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from marginbook.llm.decontamination import (
    PieceIndex,
    drop_contaminated,
    substring_edit_distance,
    mark_leaks,
)
from marginbook.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    make_random_words,
    make_random_text,
    count_python_operators,
    count_shuffles,
    table,
)
from tests.support import read_rows


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_symbol != text_symbol),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def items(spark, rows):
    return table(spark, "item_id long, text string", rows)


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("block_chars", [1 << 20, 400])
def test_leaks_match_brute_force_alignment(spark, block_chars):
    rng = random.Random(1)
    patterns = [
        make_random_words(length, length, vocabulary=9)
        for length in (4, 5, 9, 10, 14, 15, 22, 30, 41, 70)
    ]
    texts = []
    for seed in range(120):
        words = list(rng.choice(patterns))
        for _ in range(rng.randrange(len(words) // 3 + 1)):
            index = rng.randrange(len(words))
            words[index : index + rng.randrange(2)] = ["new"] * rng.randrange(2)
        texts.append(
            make_random_words(seed % 3 * 5, seed, 9)
            + words
            + make_random_words(seed % 4 * 5, -seed, 9)
        )
    distances = [
        [reference_edit_distance(pattern, text) for pattern in patterns]
        for text in texts
    ]
    expected = [
        [
            (item, row[item], len(pattern))
            for item, pattern in enumerate(patterns)
            if row[item] <= len(pattern) // 5
        ]
        for row in distances
    ]

    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    marked_df = mark_leaks(
        docs_df,
        items(spark, list(enumerate(map(" ".join, patterns)))),
        block_chars=block_chars,
    )
    assert [row.leaks for row in marked_df.orderBy("doc_id").collect()] == expected


def test_handles_edge_case_documents_and_benchmark_items(spark):
    question = "What is the capital of the moon?"
    cjk_question = "月亮的首都在哪里呢啊"
    benchmark_df = items(
        spark,
        [
            (1, question),
            (1, question),
            (None, cjk_question),
            (2, None),
            (3, ""),
            (4, "?!"),
        ],
    )
    trailing_leak_text = (
        f"{make_random_text(200_000, 'long')} “WHAT is\nthe capital—of a moon”"
    )
    rows = [
        (1, trailing_leak_text),
        (None, question),
        (None, question),
        (2, "问：月亮的首府在哪里呢啊。"),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 10)
    docs_df = documents(spark, rows, "leaks")
    actual = mark_leaks(docs_df, benchmark_df).collect()
    assert Counter((row.doc_id, *row.leaks) for row in actual if row.leaks) == {
        (1, (1, 1, 7)): 1,
        (None, (1, 0, 7)): 2,
        (2, (None, 1, 10)): 1,
    }
    assert len(actual) == len(rows) and preserves_extra_columns(actual)

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (
        clean_df.columns,
        count_python_operators(clean_df),
        count_shuffles(clean_df),
    ) == (docs_df.columns, 1, 0)
    assert sorted(row[:2] for row in clean_df.collect()) == list(
        enumerate(EDGE_CASE_TEXTS, 10)
    )


def search_with_low_memory(patterns, texts):
    index = PieceIndex(
        [Row(item_id=item_id, text=text) for item_id, text in enumerate(patterns)], 0.2
    )
    tracemalloc.start()
    try:
        leaks_per_text = index.search(pa.array(texts)).to_pylist()
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()
    return [
        [(leak["item_id"], leak["distance"]) for leak in leaks]
        for leaks in leaks_per_text
    ]


def test_shared_prefix_does_not_cause_candidate_explosion():
    patterns = [
        f"Which of the following is {make_random_text(24, seed)}" for seed in range(600)
    ]
    texts = [
        f"Which of the following is {make_random_text(40, f'text {seed}')}"
        for seed in range(600)
    ]
    assert (
        search_with_low_memory(patterns, [*texts, patterns[7], patterns[7]])
        == [[]] * 600 + [[(7, 0)]] * 2
    )


def test_finds_repetitive_item_in_repetitive_text():
    assert search_with_low_memory(["la " * 100 + "end"], ["la " * 20_000]) == [[(0, 1)]]


def test_empty_inputs_produce_no_leaks(spark):
    assert (
        mark_leaks(documents(spark, [(1, "a text")]), items(spark, [])).first().leaks
        == []
    )
    assert (
        mark_leaks(documents(spark, [(1, "a text")]), items(spark, [(1, "?")]))
        .first()
        .leaks
        == []
    )
    assert (
        mark_leaks(documents(spark, []), items(spark, [(1, "an item")])).collect() == []
    )


def test_query_flags_only_documents_containing_benchmark_items(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    passages = [item["text"] for item in read_rows(dataset_dir, "benchmark")]
    expected_ids = {
        doc["doc_id"]
        for doc in read_rows(dataset_dir, "documents")
        if any(map(doc["text"].__contains__, passages))
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, str(dataset_dir))
        .filter("contaminated")
        .collect()
    }
    assert expected_ids and flagged_ids == expected_ids
