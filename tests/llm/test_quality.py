from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marginbook.llm.classifier import (
    Classifier,
    fit_classifier,
    labelled_examples,
    fit_platt_scaling,
    predict_probabilities,
)
from marginbook.llm.quality import MEASURES, drop_low_quality, evaluate_quality
from marginbook.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    make_random_words,
    make_random_text,
    count_python_operators,
    table,
    words_of,
)
from tests.support import read_rows

LABELS_SCHEMA = "doc_id long, quality int"
LENIENT = Classifier.constant(0.6)
STRICT = Classifier.constant(0.4)


def reference_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_and_rules_on_edge_cases(spark):
    half_repeated = f"{make_random_text(15, 'twice')} {make_random_text(30, 'once')} {make_random_text(15, 'twice')}"
    texts = [
        make_random_text(50, 1),
        half_repeated,
        make_random_text(100_000, 2),
        make_random_text(49, 3),
        half_repeated.replace(make_random_text(1, "once"), ""),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "a#b\n \na#b\n \na#b \n<é>|\n\x1c\n\x1c",
        "x x x x",
        "A b c a b c",
        " ".join(make_random_words(300, 4, 5)),
    ]
    docs = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])], "kept"
    )
    evaluated_df = evaluate_quality(docs, LENIENT)
    actual = evaluated_df.collect()
    assert [tuple(row[name] for name in MEASURES) for row in actual] == [
        reference_quality_metrics(row.text) for row in actual
    ]
    assert Counter(row.doc_id for row in actual if row.kept) == {
        0: 2,
        1: 1,
        2: 1,
        None: 1,
    }
    assert all(row.kept != row.base_failed for row in actual)
    assert (
        len(actual) == len(texts) + 2
        and preserves_extra_columns(actual)
        and count_python_operators(evaluated_df) == 1
    )

    assert [row.kept for row in drop_low_quality(docs, LENIENT).collect()] == [
        "extra"
    ] * 5
    assert drop_low_quality(docs, STRICT).isEmpty()
    assert evaluate_quality(documents(spark, []), LENIENT).collect() == []


def test_labelled_examples_are_deduplicated_by_id_and_capped_at_max_rows(spark):
    docs = documents(
        spark,
        [(0, "b"), (0, "a"), (1, None), (2, "c"), (3, "d"), (None, "nameless")],
        "labels",
    )
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(0, 1), (0, 0), (1, 1), (2, 1), (3, None), (None, 1), (99, 1)],
    )
    examples = labelled_examples(docs, labels, ["quality"]).select(
        "doc_id", "labels.quality", "text"
    )
    assert sorted(examples.collect()) == [(0, 0, "a"), (1, 1, ""), (2, 1, "c")]
    assert labelled_examples(docs, labels, ["quality"], max_rows=2).count() == 2


def test_score_is_independent_of_other_texts_in_batch():
    dense_classifier = Classifier(
        np.arange(1 << 20), np.random.default_rng(1).normal(size=1 << 20), 0.0
    )
    texts = [
        make_random_text(30, 1),
        *(text or "" for text in EDGE_CASE_TEXTS),
        "a",
        "a b a b",
        "a b",
    ]
    unbatched_scores = [
        predict_probabilities(pa.array([text]), [dense_classifier])[0][0]
        for text in texts
    ]
    assert (
        predict_probabilities(pa.array(texts), [dense_classifier])[0].tolist()
        == unbatched_scores
    )
    assert len(set(unbatched_scores)) == len(set(texts))


@pytest.mark.parametrize(
    "labels, chance", [([], 0.5), ([(1, 1), (2, 1), (3, None)], 0.75)]
)
def test_predicts_smoothed_prior_when_a_class_is_missing(spark, labels, chance):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "c")])
    classifier = fit_classifier(
        labelled_examples(docs, table(spark, LABELS_SCHEMA, labels), ["quality"]),
        "quality",
    )
    assert predict_probabilities(pa.array(["any text"]), [classifier])[
        0
    ] == pytest.approx([chance])


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(2)
    margins = rng.normal(0, 10, 20_000)
    is_positive = rng.random(len(margins)) < 1 / (1 + np.exp(1 - 0.3 * margins))
    assert fit_platt_scaling(margins, is_positive) == pytest.approx((0.3, -1), rel=0.08)


@pytest.fixture(scope="module")
def unseen(spark, data_dir, tmp_path_factory):
    """Map each label name to its true values and predicted probabilities on held-out documents."""
    folder = data_dir / "sf0.1"
    corpus_dir = tmp_path_factory.mktemp("half-labelled")
    (corpus_dir / "documents.parquet").symlink_to(folder / "documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").filter(
        "doc_id % 2 = 0"
    ).write.parquet(f"{corpus_dir}/labels")
    predictions = {
        row.doc_id: row for row in quality_verdicts(spark, str(corpus_dir)).collect()
    }
    labels = [label for label in read_rows(folder, "labels") if label["doc_id"] % 2]
    return {
        name: (
            np.array([label[name] == 1 for label in labels]),
            np.array(
                [
                    predictions[label["doc_id"]][f"{name}_probability"]
                    for label in labels
                ]
            ),
        )
        for name in ("quality", "toxic")
    }


@pytest.mark.parametrize("name", ["quality", "toxic"])
def test_probabilities_are_calibrated_and_low_for_negative_examples(unseen, name):
    y_true, y_prob = unseen[name]
    assert (y_prob[~y_true] < 0.5).mean() >= 0.98
    assert y_prob.mean() == pytest.approx(y_true.mean(), abs=0.02)


@pytest.mark.parametrize("name, least_recall", [("quality", 0.98), ("toxic", 0.9)])
def test_held_out_recall_meets_threshold(unseen, name, least_recall):
    y_true, y_prob = unseen[name]
    assert (y_prob[y_true] >= 0.5).mean() >= least_recall
