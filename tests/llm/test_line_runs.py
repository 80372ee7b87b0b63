import random
from collections import Counter

import duckdb
import pytest

from marginbook.llm.line_runs import (
    drop_repeated_lines,
    compute_fingerprints,
    remove_repeated_lines,
)
from marginbook.llm.queries import (
    TEXTS_WITHOUT_REPEATED_LINES_SQL,
    texts_without_repeated_lines,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    count_python_operators,
)


def brute_force_deduplicate_lines(texts, min_run):
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for indices in zip(*(non_blank_indices[offset:] for offset in range(min_run))):
            run = tuple(lines[index].strip() for index in indices)
            if run in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        yield "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ), len(removed)


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_winnowing_matches_brute_force(spark, min_run):
    rng = random.Random(min_run)
    texts = [
        "\n".join(rng.choices([*"abcdef", " a\t", ""], k=rng.randrange(40)))
        for _ in range(60)
    ]
    actual_df = remove_repeated_lines(
        documents(spark, list(enumerate(texts))), min_run
    ).orderBy("doc_id")
    assert [(row.text, row.n_removed_lines) for row in actual_df.collect()] == list(
        brute_force_deduplicate_lines(texts, min_run)
    )
    assert count_python_operators(actual_df) == 0


def test_removes_one_and_two_line_duplicates(spark):
    texts = ["a\nb\nc", "a", "x\nb\n\nc\ny", "z\n a\t\nz", "v\nc\n\na\nw"]
    docs_df = documents(spark, list(enumerate(texts)))
    actual_df = (
        remove_repeated_lines(docs_df)
        .orderBy("doc_id")
        .select("text", "n_removed_lines")
    )
    assert actual_df.collect() == [
        (texts[0], 0),
        ("", 1),
        ("x\ny", 3),
        ("z", 2),
        ("v\n\nw", 2),
    ]
    assert count_python_operators(actual_df) == 0
    assert sorted(row.doc_id for row in drop_repeated_lines(docs_df).collect()) == [
        0,
        2,
        3,
        4,
    ]


def test_query_keeps_only_first_occurrence_of_each_line(spark, sample_dir):
    def collect_non_blank_lines(docs_df):
        lines = (
            line
            for row in docs_df.orderBy("doc_id").collect()
            for line in (row.text or "").split("\n")
        )
        return [stripped for line in lines if (stripped := line.strip(" \t\r"))]

    input_lines = collect_non_blank_lines(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert collect_non_blank_lines(
        texts_without_repeated_lines(spark, sample_dir)
    ) == list(dict.fromkeys(input_lines))


def test_fingerprint_count_matches_expected_winnowing_density(spark):
    docs_df = documents(spark, [(1, "\n".join(map(str, range(4000))))])
    assert compute_fingerprints(docs_df, 7).count() == pytest.approx(
        4000 * 2 / (7 + 1), rel=0.1
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {number}" for number in range(40_000))
    rows = [
        (None, "a\nb\nc\nz"),
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "x\na\n\nb\nc\nd\ny"),
        (2, "b\nc\nd"),
    ]
    rows += [
        (3, long_text),
        (4, f"first\n{long_text}\nlast"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    actual = remove_repeated_lines(documents(spark, rows, "removed")).collect()
    assert Counter((*row[:2], *row.removed) for row in actual) == Counter(
        [
            (None, "z", (0, 3, 1)),
            *rows[1:3],
            (2, "x\ny", (1, 6, 1)),
            (2, "", (0, 3, 1)),
            (3, long_text),
            (4, "first\nlast", (1, 40_001, 3)),
            *enumerate(EDGE_CASE_TEXTS, 10),
        ]
    )
    assert preserves_extra_columns(actual)


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs_df = documents(
        spark,
        [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "a\nb\nc\nd"), (4, ""), (5, None)],
        "remains",
    )
    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, "a\nb\nc"),
        (3, "d"),
        (4, ""),
        (5, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{dataset_dir}/documents.parquet'"
        )
        expected = connection.sql(TEXTS_WITHOUT_REPEATED_LINES_SQL).fetchall()
    assert any(removed for *_, removed in expected)
    assert sorted(
        map(tuple, texts_without_repeated_lines(spark, str(dataset_dir)).collect())
    ) == sorted(expected)
