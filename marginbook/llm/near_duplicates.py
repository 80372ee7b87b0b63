"""Near-duplicate document detection using BagMinHash.

Each document is represented as a bag (multiset) of shingles, which are lowercase word n-grams. Two documents match if
their weighted Jaccard similarity, the sum of minimum counts over the sum of maximum counts, meets the threshold.
Signatures and LSH banding only generate candidate pairs; each pair is verified on the full bags. Documents with
identical bags share one *item* from the first pass on, so exact duplicates add no cost to the similarity search.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, to_json

from marginbook.llm.arrays import (
    SLICE_ROWS,
    batch_udf,
    random_at,
    to_list_array,
    range_sums,
    to_struct_array,
    spread,
)
from marginbook.llm.bag_minhash import bag_minhash
from marginbook.llm.banding import Banding, find_collisions, cluster_similar_items
from marginbook.llm.documents import (
    document_key,
    pack_rows,
    sanitize_text,
    unpack_rows,
    with_texts,
)
from marginbook.llm.tables import stored
from marginbook.llm.words import RunHasher, split_words
from marginbook.operators.joins import null_safe_join

_ROW_BITS = SLICE_ROWS.bit_length()


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.utf8_lower(texts))
    return RunHasher(words.hashes).shingles(
        words.offsets[:-1], words.offsets[1:], width
    )


def _compute_signatures(
    texts: pa.Array, width: int, banding: Banding
) -> pa.StructArray:
    shingles, offsets = _shingles(texts, width)
    # Pack the row index into the high bits so a single sort counts the shingles of all texts.
    row_prefixes = np.arange(len(offsets), dtype=np.uint64) << (64 - _ROW_BITS)
    keys, counts = np.unique(
        np.repeat(row_prefixes[:-1], np.diff(offsets)) | (shingles >> _ROW_BITS),
        return_counts=True,
    )
    signatures = bag_minhash(
        keys << _ROW_BITS, counts, np.searchsorted(keys, row_prefixes), banding.hashes
    )
    return to_struct_array(
        item=range_sums(shingles, offsets[:-1], offsets[1:]),
        buckets=banding.buckets(signatures),
    )


def _bags_as_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Hash each shingle with its occurrence index, so Jaccard on the sets equals weighted Jaccard on the bags."""
    shingles, offsets = _shingles(texts, width)
    value_counts = [
        np.unique(bag, return_counts=True) for bag in np.split(shingles, offsets[1:-1])
    ]
    unique_shingles, counts = (np.concatenate(column) for column in zip(*value_counts))
    shingle_indices, occurrence_indices = spread(counts)
    return to_list_array(
        random_at(unique_shingles[shingle_indices], occurrence_indices), offsets
    )


def _assign_clusters(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 128,
) -> DataFrame:
    """Return each row's ``doc`` key, with its cluster's ``first`` document and row count (``class_size``)."""
    signature_fn = partial(
        _compute_signatures,
        width=shingle_words,
        banding=Banding.tuned(threshold, recall, max_hashes),
    )
    signature = batch_udf(signature_fn, "item long, buckets array<long>")(
        sanitize_text()
    )
    signatures = stored(
        docs.select(document_key(), signature.alias("signature")).select(
            "doc", "signature.*"
        )
    )
    collisions = find_collisions(signatures)

    candidates = null_safe_join(
        signatures, collisions.select("item").distinct(), ["item"], "left_semi"
    )
    texts = with_texts(candidates.groupBy("item").agg(F.min("doc").alias("doc")), docs)
    shingle_udf = batch_udf(partial(_bags_as_sets, width=shingle_words), "array<long>")
    item_clusters = cluster_similar_items(
        collisions,
        stored(texts.select("item", shingle_udf("text").alias("shingles"))),
        threshold,
    )

    members = null_safe_join(signatures, item_clusters, ["item"], "left").selectExpr(
        "doc", "ifnull(leader, item) AS leader"
    )
    clusters = members.groupBy("leader").agg(
        F.min("doc").alias("first"), count("*").alias("class_size")
    )
    return null_safe_join(members, clusters, ["leader"])


def cluster_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each row of ``docs``.

    A cluster is a connected component of matching documents. Its first document provides the ``class_id``, and all
    others are flagged as duplicates. ``settings`` accepts ``threshold`` (0.8), ``shingle_words`` (5), ``recall`` for
    a pair exactly at the threshold (0.9999) and ``max_hashes`` per signature (128).

    A text shorter than a shingle is treated as one shingle. Null texts and texts without words form one cluster.
    Duplicate rows get the same result and all count towards ``class_size``. Other columns are ignored. Empty input
    produces empty output.
    """
    return _assign_clusters(docs, **settings).selectExpr(
        "doc.id AS doc_id",
        "first.id AS class_id",
        "class_size",
        "doc != first AS is_duplicate",
    )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster, with all columns, even if it is duplicated."""
    representatives = (
        _assign_clusters(docs, **settings)
        .filter("doc = first")
        .select("doc")
        .distinct()
    )
    # Rows of the same document may differ in other columns. Take the minimum so that retries are deterministic.
    tiebreaker = to_json(col("row").dropFields("text"))
    deduplicated = (
        pack_rows(docs).groupBy("doc").agg(min_by("row", tiebreaker).alias("row"))
    )
    return unpack_rows(deduplicated.join(representatives, "doc", "left_semi"))
