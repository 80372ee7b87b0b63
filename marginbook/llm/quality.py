"""Document quality filtering using two heuristic rules and a trained classifier with a fixed threshold."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marginbook.llm.arrays import (
    batch_udf,
    random_at,
    range_sums,
    to_struct_array,
    spread,
    utf8_bytes,
)
from marginbook.llm.classifier import Classifier, predict_probabilities
from marginbook.llm.documents import sanitize_text, temp_column_name
from marginbook.llm.words import RunHasher, Words, split_words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    text_indices, positions = spread(np.maximum(words.counts - _REPEAT_WINDOW + 1, 0))
    starts = words.offsets[text_indices] + positions
    ngram_hashes = random_at(
        RunHasher(words.hashes).sliding(_REPEAT_WINDOW)[starts], text_indices
    )
    repeat_mask = np.zeros(len(words.hashes), np.int64)
    repeat_mask[
        starts[pd.Series(ngram_hashes).duplicated(keep=False).to_numpy(), None]
        + np.arange(_REPEAT_WINDOW)
    ] = 1
    return range_sums(repeat_mask, words.offsets[:-1], words.offsets[1:])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _compute_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    words, (data, offsets) = split_words(texts), utf8_bytes(texts)
    whitespace_counts = np.diff(offsets) - range_sums(
        words.ends - words.starts, words.offsets[:-1], words.offsets[1:]
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_counts,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), offsets)
        ),
        "n_dup_lines": np.array(
            [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _evaluate_batch(
    texts: pa.Array, classifiers: Mapping[str, Classifier], limits: Thresholds
) -> pa.StructArray:
    measures = _compute_measures(texts)
    probabilities = dict(
        zip(classifiers, predict_probabilities(texts, list(classifiers.values())))
    )
    is_repetitive = (
        100 * measures["n_repeat_words"]
        > limits.max_repeat_percent * measures["n_words"]
    )
    fails_heuristics = (measures["n_words"] < limits.min_words) | is_repetitive
    keep_mask = ~fails_heuristics & (
        probabilities["quality_probability"] >= limits.min_probability
    )
    return to_struct_array(
        **measures, base_failed=fails_heuristics, kept=keep_mask, **probabilities
    )


def _quality_column(
    quality_classifier: Classifier,
    limits: Thresholds,
    extra_classifiers: Mapping[str, Classifier],
) -> Column:
    classifiers = {"quality_probability": quality_classifier, **extra_classifiers}
    fields = [
        *(f"{name} long" for name in MEASURES),
        "base_failed boolean",
        "kept boolean",
    ]
    schema = ", ".join([*fields, *(f"{name} double" for name in classifiers)])
    return batch_udf(
        partial(_evaluate_batch, classifiers=classifiers, limits=limits),
        schema,
        size=1 << 18,
    )(sanitize_text())


def evaluate_quality(
    docs: DataFrame,
    quality_classifier: Classifier,
    limits: Thresholds = Thresholds(),
    **extra_classifiers: Classifier,
) -> DataFrame:
    """Add the full-text ``MEASURES``, ``base_failed``, ``kept`` and ``quality_probability`` columns to ``docs``.

    ``word_chars`` counts characters in words, ``n_symbols`` characters from ``#*$%&|<>``, ``n_dup_lines`` non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` words in repeated trigrams. ``base_failed`` is true
    if the text is too short or too repetitive. ``kept`` is true if it passes both rules and its quality probability
    meets the threshold. Any ``extra_classifiers``, such as one for toxicity, run in the same pass and add a
    probability column named after their keyword, without affecting ``kept``.

    Null and empty texts have no words and fail. Duplicate rows are evaluated independently. Other columns are
    preserved unless they share a name with an output column. Empty input produces empty output.
    """
    temp_col = temp_column_name(docs)
    scored = docs.withColumn(
        temp_col, _quality_column(quality_classifier, limits, extra_classifiers)
    )
    return scored.withColumns(
        {
            field: col(temp_col)[field]
            for field in scored.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def drop_low_quality(
    docs: DataFrame, quality_classifier: Classifier, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Filter ``docs`` to the rows that ``evaluate_quality`` marks as ``kept``, preserving all columns."""
    return docs.where(_quality_column(quality_classifier, limits, {})["kept"])
