from collections import Counter

from marginbook.llm.passages import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    brute_force_components,
    preserves_extra_columns,
    make_random_words,
    make_random_text,
    count_shingles,
    words_of,
)


def brute_force_deduplicate_passages(texts, min_words):
    """Return each text's remaining words after deduplicating by comparing all paragraphs and all windows."""
    words = [words_of(text.lower()) for text in texts]
    removed = [set() for _ in texts]
    first_doc_by_window = {}
    paragraphs = []
    for doc_id, text in enumerate(texts):
        for start in range(len(words[doc_id]) - min_words + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[doc_id][start : start + min_words]), doc_id
                )
                < doc_id
            ):
                removed[doc_id].update(range(start, start + min_words))
        start = 0
        for line in map(words_of, text.lower().split("\n")):
            if len(line) >= min_words:
                paragraphs.append(
                    (set(count_shingles(line)), doc_id, range(start, start + len(line)))
                )
            start += len(line)
    component_ids = brute_force_components(
        paragraphs, lambda a, b: 5 * len(a[0] & b[0]) >= 4 * len(a[0] | b[0])
    )
    for index, (_, doc_id, span) in enumerate(paragraphs):
        if component_ids[index] != index:
            removed[doc_id].update(span)
    return [
        [word for i, word in enumerate(doc) if i not in dropped]
        for doc, dropped in zip(words, removed)
    ]


def test_removes_repeated_passages_at_any_position_and_preserves_clean_text(spark):
    passage = make_random_text(50, "passage")
    paragraph = make_random_text(100, "paragraph")
    short = make_random_text(49, "short")
    long = make_random_text(60_000, "long")
    other = make_random_text(40, "other")
    cases = [
        (f"{other} {passage} after\n{paragraph}\n{short} ", None, []),
        (f"left {passage.upper()} right", "left right", [(1, 51, 0)]),
        (f"top\n{passage.replace(' ', chr(10))} bottom", "top\nbottom", [(1, 51, 0)]),
        (
            f"head\n{replace_random_words(paragraph, 2, 'near')}\nfoot",
            "head\nfoot",
            [(1, 101, 0)],
        ),
        (f"{passage} as a similar paragraph", "", [(0, 54, 0)]),
        (f"  only {short} again  ", None, []),
        (f"{long} {passage} end", f"{long} end", [(60_000, 60_050, 0)]),
        *((text, None, []) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    actual = (
        remove_repeated_passages(documents(spark, rows, "removed"))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed) for row in actual] == [
        (cleaned if spans else text, spans) for text, cleaned, spans in cases
    ]
    assert [row.n_removed_words for row in actual[:7]] == [0, 50, 50, 100, 54, 0, 50]
    assert preserves_extra_columns(actual)


def test_matches_brute_force_deduplication(spark):
    # A two-word vocabulary produces many partial, overlapping and periodic repeats.
    texts = [
        " ".join(make_random_words(150, seed, vocabulary=2)) for seed in range(30)
    ] + ["a " * 99, "b " + "a " * 20]
    for seed in range(40):
        texts.append(
            "\n".join(
                replace_random_words(
                    make_random_text(60, (seed + part) % 7), seed % 4, f"{seed}{part}"
                )
                for part in range(2)
            )
        )
    repeated_text = " ".join(
        make_random_text(20, part) for part in ("left", "pasted", "right") * 2
    )
    texts += [make_random_text(20, "pasted"), repeated_text]
    result_df = remove_repeated_passages(
        documents(spark, list(enumerate(texts))), min_words=16, recall=0.999999
    )
    assert [
        words_of(row.text) for row in result_df.orderBy("doc_id").collect()
    ] == brute_force_deduplicate_passages(texts, 16)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    passage = make_random_text(60, "passage")
    rows = [
        (None, f"nameless\n{passage}"),
        (1, passage),
        (1, passage),
        (2, f"a\n{passage}"),
        (2, f"b\n{passage}"),
    ]
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert Counter(row[:2] for row in actual) == {
        (None, "nameless"): 1,
        (1, passage): 2,
        (2, "a"): 1,
        (2, "b"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
