import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from marginbook.llm import suffix_tree
from marginbook.llm.queries import language_model_scores
from marginbook.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.llm.support import EDGE_CASE_TEXTS, documents, words_of
from tests.support import read_rows

END, UNKNOWN = " end", " unknown"


def reference_tokenize(text):
    return [*(word.encode().lower().decode() for word in words_of(text)), END]


def get_token_contexts(text, depth):
    """Yield each token with its preceding contexts, longest first."""
    tokens = [END, *reference_tokenize(text)]
    for i in range(1, len(tokens)):
        yield tokens[i], [
            tuple(tokens[i - length : i]) for length in range(min(depth, i), -1, -1)
        ]


def compute_full_distributions(texts, depth, least):
    """Build a reference tree that maps each retained context to its full next-token distribution."""
    counts = defaultdict(Counter)
    for text in texts:
        for token, contexts in get_token_contexts(text, depth):
            for context in contexts:
                counts[context][token] += 1
    n_tokens = counts[()].total()
    tree = {
        (): {
            token: (counts[()][token] + 1) / (n_tokens + len(counts[()]) + 1)
            for token in [*counts[()], UNKNOWN]
        }
    }
    for context in sorted(filter(None, counts), key=len):
        parent = next(
            tree[context[start:]]
            for start in range(1, len(context) + 1)
            if context[start:] in tree
        )
        total, retained = counts[context].total(), {}
        for token, count in counts[context].items():
            outcomes = ((count, parent[token]), (total - count, 1 - parent[token]))
            if count >= least and sum(
                n * math.log(n / total / prob) for n, prob in outcomes if n
            ) >= math.log(n_tokens):
                retained[token] = count
        if retained:
            backoff_scale = (total - sum(retained.values())) / (
                1 - sum(map(parent.get, retained))
            )
            tree[context] = {
                token: (
                    retained.get(token, backoff_scale * prob) + len(retained) * prob
                )
                / (total + len(retained))
                for token, prob in parent.items()
            }
    return tree


def phrases(seed):
    """Generate text where the previous one to three words predict the next, mixed with rare, uninformative words."""
    rng = random.Random(seed)
    common_phrases = ["a b c d", "e b c f", "g c h", "A B", "x", "y", "z"]
    return " ".join(
        rng.choice([*common_phrases, f"r{rng.randrange(400)}"])
        for _ in range(rng.randrange(30))
    )


@pytest.mark.parametrize("min_share", [1e-6, 0.02, 1.0])
def test_scores_use_longest_retained_context(spark, min_share):
    training_texts = [*map(phrases, range(300)), *EDGE_CASE_TEXTS]
    tree = compute_full_distributions(training_texts, depth=3, least=3)
    assert all(
        sum(distribution.values()) == pytest.approx(1) for distribution in tree.values()
    )
    assert ("a", "b", "c") in tree and ("x", "y", "z") not in tree

    texts = [
        *map(phrases, range(290, 320)),
        *EDGE_CASE_TEXTS,
        "never seen",
        " ".join(map(phrases, range(5000))),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    model = fit_suffix_tree(
        documents(spark, list(enumerate(training_texts))), min_share=min_share
    )
    actual = score_texts(
        documents(spark, rows, "score", "kept", "rare"), model
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        steps = [
            (
                token if token in tree[()] else UNKNOWN,
                next(filter(tree.__contains__, contexts)),
            )
            for token, contexts in get_token_contexts(texts[row.doc_id or 0], 3)
        ]
        assert row.n_tokens == len(steps)
        assert row.n_known == sum(token != UNKNOWN for token, _ in steps)
        assert row.n_in_context == sum(context != () for _, context in steps)
        assert row.base_score == pytest.approx(
            sum(math.log10(tree[()][token]) for token, _ in steps)
        )
        assert row.score == pytest.approx(
            sum(math.log10(tree[context][token]) for token, context in steps)
        )


def test_min_share_bounds_tree_size(spark):
    tree = fit_suffix_tree(
        documents(spark, list(enumerate(map(phrases, range(300))))), min_share=0.1
    ).tree
    assert 0 < max(len(tree.tokens), *(len(level.grams) for level in tree.levels)) <= 10


def test_saturated_prefilters_do_not_change_scores(spark, monkeypatch):
    docs = documents(
        spark, list(enumerate([*map(phrases, range(300)), *EDGE_CASE_TEXTS]))
    )
    expected = sorted(
        score_texts(docs, fit_suffix_tree(docs, min_share=0.02)).collect()
    )
    monkeypatch.setattr(suffix_tree, "_MAX_SIEVE_WORDS", 1)
    actual = sorted(score_texts(docs, fit_suffix_tree(docs, min_share=0.02)).collect())
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]


def test_rare_ngrams_yield_one_row_per_text_regardless_of_bucket_count(
    spark, monkeypatch
):
    texts = [*map(phrases, range(300))]
    docs = documents(spark, list(enumerate(texts)))
    model = fit_suffix_tree(docs, max_depth=1, min_share=1.0)
    expected = sorted(score_texts(docs, model).collect())

    captured_dfs = []
    map_in_arrow = type(docs).mapInArrow
    monkeypatch.setattr(
        type(docs),
        "mapInArrow",
        lambda *args: captured_dfs.append(map_in_arrow(*args)) or captured_dfs[-1],
    )
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_BUCKET", model.n_tokens // 16)
    actual = sorted(score_texts(docs, model).collect())
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]
    assert [df.count() for df in captured_dfs if "log_lift" in df.columns] == [
        len(set(texts))
    ]


def test_fit_leaves_only_vocabulary_and_weight_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    markers_before = set(checkpoint_dir.rglob("_SUCCESS"))
    model = fit_suffix_tree(documents(spark, list(enumerate(map(phrases, range(50))))))
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - markers_before) == 1 + len(
        model.rare
    )


def test_empty_tables(spark):
    model = fit_suffix_tree(documents(spark, []))
    assert score_texts(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]
    assert score_texts(documents(spark, []), model).collect() == []


def test_query_counts_are_exact_and_held_out_score_beats_unigram_baseline(
    spark, data_dir
):
    folder = data_dir / "sf0.01"
    tokens = {
        doc["doc_id"]: reference_tokenize(doc["text"])
        for doc in read_rows(folder, "documents")
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    n_tokens = counts.total()

    actual = language_model_scores(spark, str(folder)).collect()
    assert len(actual) == len(tokens)
    for row in actual:
        frequencies = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(frequencies),
            sum(map(bool, frequencies)),
            n_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / (n_tokens + len(counts) + 1)) for n in frequencies)
        )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
