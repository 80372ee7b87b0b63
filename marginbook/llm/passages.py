"""Passage-level deduplication using MinHash LSH on paragraphs.

A *paragraph* is a line of at least ``min_words`` words. Paragraph signatures are banded, candidate pairs are verified
by the exact Jaccard similarity of their shingles, and only the first paragraph of each connected component is kept.

That alone would miss passages embedded in unrelated paragraphs or spanning several short lines, so every sliding
*window* of ``min_words`` words is also treated as a paragraph. Windows must match exactly, so a single band of one
MinHash gives full recall. Adjacent windows usually share a MinHash and are grouped into one *run* (the ``stretches``
column); only runs that collide without being identical are compared window by window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    when,
    zeroifnull,
)

from marginbook.llm.arrays import (
    batch_udf,
    to_list_array,
    mix64,
    range_sums,
    to_struct_array,
    spread,
)
from marginbook.llm.banding import Banding, find_collisions, cluster_similar_items
from marginbook.llm.documents import (
    join_findings,
    document_key,
    find_duplicate_spans,
    merge_spans,
    sanitize_text,
    unpack_rows,
    with_texts,
)
from marginbook.llm.tables import stored
from marginbook.llm.words import RunHasher, Words, split_words
from marginbook.operators.joins import null_safe_join

_UNITS_SCHEMA = """
    paragraphs array<struct<start: int, end: int, item: long, buckets: array<long>>>,
    stretches array<struct<start: int, end: int, item: long, bucket: long>>"""


def _group_ranges_by_text(
    words: Words, starts: np.ndarray, ends: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group a batch's word ranges into one list per text, with positions relative to the text's first word."""
    text_offsets = words.offsets[words.text_at(starts)]
    ranges = to_struct_array(
        start=(starts - text_offsets).astype(np.int32),
        end=(ends - text_offsets).astype(np.int32),
        **fields,
    )
    return to_list_array(ranges, np.searchsorted(starts, words.offsets))


def minhash(shingles: np.ndarray, offsets: np.ndarray, n_hashes: int) -> np.ndarray:
    """Compute the MinHash signature of each non-empty set of shingle hashes, using ``n_hashes`` permutations."""
    signatures = np.empty((len(offsets) - 1, n_hashes), np.uint64)
    for i, multiplier in enumerate(
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | 1
    ):
        signatures[:, i] = np.minimum.reduceat(shingles * multiplier, offsets[:-1])
    return signatures


def _hash_paragraphs(
    words: Words,
    hasher: RunHasher,
    min_words: int,
    shingle_words: int,
    banding: Banding,
) -> pa.ListArray:
    boundaries = np.union1d(
        words.offsets,
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
    )
    is_paragraph = np.diff(boundaries) >= min_words
    starts = boundaries[:-1][is_paragraph]
    ends = boundaries[1:][is_paragraph]
    shingles, offsets = hasher.shingles(starts, ends, shingle_words)
    buckets = banding.buckets(minhash(shingles, offsets, banding.hashes))
    return _group_ranges_by_text(
        words,
        starts,
        ends,
        item=range_sums(shingles, offsets[:-1], offsets[1:]),
        buckets=buckets,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def _hash_word_runs(words: Words, hasher: RunHasher, min_words: int) -> pa.ListArray:
    # Half-window shingles rarely collide by chance, yet their minimum seldom changes between adjacent windows.
    width = (min_words + 1) // 2
    text_indices, positions = spread(np.maximum(words.counts - min_words + 1, 0))
    window_starts = words.offsets[text_indices] + positions
    min_hashes = _sliding_minimum(hasher.sliding(width), min_words - width + 1)[
        window_starts
    ]
    first_windows = np.flatnonzero(
        (positions == 0) | (min_hashes != np.roll(min_hashes, 1))
    )
    starts = window_starts[first_windows]
    ends = starts + np.diff(first_windows, append=len(window_starts)) + min_words - 1
    return _group_ranges_by_text(
        words,
        starts,
        ends,
        item=hasher.between(starts, ends),
        bucket=min_hashes[first_windows],
    )


def _extract_units(
    texts: pa.Array, min_words: int, shingle_words: int, banding: Banding
) -> pa.StructArray:
    words = split_words(pc.utf8_lower(texts))
    hasher = RunHasher(words.hashes)
    return to_struct_array(
        paragraphs=_hash_paragraphs(words, hasher, min_words, shingle_words, banding),
        stretches=_hash_word_runs(words, hasher, min_words),
    )


def _shingle_ranges(texts: pa.Array, ranges: pa.ListArray) -> pa.ListArray:
    words, (text_indices, _) = split_words(pc.utf8_lower(texts)), spread(
        pc.list_value_length(ranges).to_numpy()
    )
    start, end, width = (
        ranges.flatten().field(name).to_numpy() for name in ("start", "end", "width")
    )
    text_offsets = words.offsets[text_indices]
    shingles = to_list_array(
        *RunHasher(words.hashes).shingles(
            text_offsets + start, text_offsets + end, width
        )
    )
    return to_list_array(
        shingles, np.searchsorted(text_indices, np.arange(len(texts) + 1))
    )


def _representative_ranges(
    paragraphs: DataFrame, runs: DataFrame, shingle_words: int, min_words: int
) -> DataFrame:
    """Select representative ranges for each group of exact duplicates, with the shingle ``width`` to use.

    Identical paragraphs are represented by their first occurrence. Identical runs are only removed from later
    documents, so every occurrence in the first document is selected.
    """
    first_paragraphs = paragraphs.groupBy("item").agg(
        expr("min(struct(doc, start, end)) AS first")
    )
    first_docs = runs.groupBy("item").agg(F.min("doc").alias("doc"))
    first_doc_runs = null_safe_join(runs, first_docs, ["item", "doc"], "left_semi")
    return first_paragraphs.selectExpr(
        "item", "first.*", f"{shingle_words} AS width"
    ).union(
        first_doc_runs.selectExpr(
            "item", "doc", "start", "end", f"{min_words} AS width"
        )
    )


def _with_shingles(ranges: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``shingles`` of ``width`` words to each word range (``doc``, ``start``, ``end``, ``item``)."""
    ranges_by_doc = ranges.groupBy("doc").agg(
        expr("collect_set(struct(start, end, width, item)) AS range")
    )
    shingles = batch_udf(_shingle_ranges, "array<array<long>>")("text", "range")
    shingled = with_texts(ranges_by_doc, docs).select(
        "doc", "range", shingles.alias("shingles")
    )
    return stored(
        shingled.selectExpr("doc", "inline(arrays_zip(range, shingles))").select(
            "doc", "range.*", "shingles"
        )
    )


def _find_colliding_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that share a bucket, with ``mixed`` set if the bucket's runs are not all identical."""
    buckets = runs.groupBy("bucket").agg(
        expr("count(*) AS crowd"), expr("min(item) != max(item) AS mixed")
    )
    return stored(
        null_safe_join(runs, buckets.filter("crowd > 1"), ["bucket"]).drop(
            "bucket", "crowd"
        )
    )


def _remove_word_ranges(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove word ranges from texts, keeping a line break between words that were on different lines."""
    words, cleaned_texts = split_words(texts), []
    data = words.data.tobytes()
    for text_start, text_end, text_spans in zip(
        words.offsets, words.offsets[1:], spans.to_pylist()
    ):
        boundaries = [
            text_start,
            *(
                text_start + span[key]
                for span in text_spans
                for key in ("start", "end")
            ),
            text_end,
        ]
        parts, prev_end = [], None
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            if start < end:
                if prev_end:
                    parts.append(
                        b"\n"
                        if data.find(b"\n", prev_end, words.starts[start]) >= 0
                        else b" "
                    )
                prev_end = words.ends[end - 1]
                parts.append(data[words.starts[start] : prev_end])
        cleaned_texts.append(b"".join(parts))
    return pa.array(cleaned_texts, pa.string())


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    joined = join_findings(docs, stored(merge_spans(spans)))
    has_spans = isnotnull("spans")
    removed = coalesce("spans", array())
    cleaned_text = batch_udf(_remove_word_ranges, "string")(
        sanitize_text(when(has_spans, col("row.text"))), removed
    )
    text = when(has_spans, cleaned_text).otherwise(col("row.text"))
    return unpack_rows(
        joined, text=text, n_removed_words=zeroifnull("covered"), removed=removed
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    max_hashes: int = 64,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_removed_words`` and ``removed``, keeping all rows.

    Ignoring case and whitespace, this removes paragraphs connected to an earlier one by similarities of at least
    ``threshold``, and every sequence of ``min_words`` words found in an earlier document. ``recall`` is the
    probability of detecting a paragraph pair exactly at the threshold. ``removed`` lists word ranges (zero-based
    ``start``, exclusive ``end``) with the ``source_id`` of a document where they first occur.

    Texts with nothing to remove are returned unchanged, even if null or empty; modified texts are also trimmed and may
    become empty. Duplicate rows count as one document and all get the same result. Other columns are preserved unless
    they share a name with an output column. Empty input produces empty output.
    """
    if not 0 < shingle_words < min_words:
        raise ValueError("a shingle must be shorter than the shortest passage")
    banding = Banding.tuned(threshold, recall, max_hashes)
    units_udf = batch_udf(
        partial(
            _extract_units,
            min_words=min_words,
            shingle_words=shingle_words,
            banding=banding,
        ),
        _UNITS_SCHEMA,
    )
    units = stored(
        docs.select(document_key(), units_udf(sanitize_text()).alias("units")).select(
            "doc", "units.*"
        )
    )
    paragraphs = units.select("doc", inline("paragraphs"))
    collisions = find_collisions(paragraphs)
    runs = _find_colliding_runs(units.select("doc", inline("stretches")))

    candidates = null_safe_join(
        paragraphs, collisions.select("item").distinct(), ["item"], "left_semi"
    )
    shingled = _with_shingles(
        _representative_ranges(
            candidates, runs.filter("mixed"), shingle_words, min_words
        ),
        docs,
    )

    shingle_sets = shingled.filter(f"width = {shingle_words}").select(
        "item", array_distinct("shingles").alias("shingles")
    )
    clustered = null_safe_join(
        paragraphs,
        cluster_similar_items(collisions, shingle_sets, threshold),
        ["item"],
        "left",
    )
    windows = (
        shingled.filter(f"width = {min_words}")
        .selectExpr("doc", "start", "posexplode(shingles) AS (step, item)")
        .selectExpr(
            "doc", "start + step AS start", f"start + step + {min_words} AS end", "item"
        )
    )
    spans = (
        find_duplicate_spans(
            clustered.selectExpr(
                "doc", "start", "end", "ifnull(leader, item) AS leader"
            ),
            "leader",
        )
        .union(find_duplicate_spans(runs, "item", order="doc"))
        .union(find_duplicate_spans(windows, "item", order="doc"))
    )
    return _remove_spans(docs, spans)
