"""Language-model scoring with a probabilistic suffix tree.

Based on Ron, Singer and Tishby, "The power of amnesia" (Machine Learning, 1996). Tokens are ASCII-lowercased words,
plus one end token per text, which also serves as its start token. The root of the tree is a unigram model with add-one
smoothing. Deeper nodes are *contexts* of preceding tokens. A context is retained only if some token follows it
significantly more or less often than its suffix predicts, and each token is scored by its longest retained context.

All counts are exact and cover the whole training corpus. The tree grows with the corpus, so it is stored in tables,
one per n-gram (*gram*) length. The product of the factors along a token's path gives the distribution of its longest
retained context, so a text's score is a sum of *weights* over its grams. The weights of the most frequent grams are
sent to every task, and the rest are joined on their hash. Because every token produces one gram of each length, grams
are shuffled in packed arrays, and a size-bounded Bloom filter (``Sieve``) first drops most of those that cannot be in
a table. The Bloom filters do not affect counts or scores.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, xxhash64

from marginbook.llm.arrays import (
    batch_udf,
    random_at,
    counts_to_offsets,
    to_struct_array,
    slice_batch,
    spread,
)
from marginbook.llm.documents import sanitize_text
from marginbook.llm.tables import stored
from marginbook.llm.words import split_words
from marginbook.operators.joins import null_safe_join
from marginbook.operators.unions import union_by_name
from marginbook.storage.files import temporary_folder

_END = 0
_ROWS_PER_BATCH = 1 << 17
_TEXT_BYTES_PER_PACKING = 1 << 22
_TOKENS_PER_BUCKET = 1 << 20
_MAX_SIEVE_WORDS = 1 << 20
_UNFILTERED_PASSES = 3
_WEIGHTS = ("n_known", "log_counts", "log_lift", "n_in_context")
_SUMS = ", ".join(f"{name} double" for name in _WEIGHTS)

# Kullback-Leibler divergence between two Bernoulli distributions, in nats, summed over all occurrences of a context.
_DIVERGENCE = """
    n * ln(n / total / least(expected, 1 - 1e-15))
    + IF(n < total, (total - n) * ln((1 - n / total) / greatest(1 - expected, 1e-15)), 0)"""

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Level:
    """Hashed grams of one length, each with a row of ``_WEIGHTS``."""

    grams: pd.Index
    weights: np.ndarray

    def sums(
        self, grams: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``grams`` and return the ID and summed weights of each run of equal ``text_ids`` with a match."""
        indices = self.grams.get_indexer(grams)
        matched = np.flatnonzero(indices >= 0)
        starts = _run_starts(text_ids[matched])
        return text_ids[matched[starts]], np.add.reduceat(
            self.weights.take(indices[matched], axis=0), starts
        )


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter in which each gram sets two bits in one of the ``words``. The word count is a power of two."""

    words: np.ndarray
    n_grams: int

    @classmethod
    def of(cls, grams: DataFrame) -> "Sieve":
        n_grams = grams.count()
        words = np.zeros(min(1 << n_grams.bit_length(), _MAX_SIEVE_WORDS), np.int64)
        bits_expr = "bit_or(shiftleft(1L, int(gram & 63)) | shiftleft(1L, int(shiftright(gram, 6) & 63))) AS bits"
        nonzero_words = grams.groupBy(
            expr(f"int(shiftright(gram, 12) & {len(words) - 1}) AS word")
        ).agg(expr(bits_expr))
        with temporary_folder(grams.sparkSession) as folder:
            nonzero_words = stored(nonzero_words, folder).toArrow()
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words, n_grams)

    @property
    def is_fine(self) -> bool:
        """Whether the false positive rate is at most one in six."""
        return self.n_grams <= 16 * len(self.words)

    def passes(self, grams: np.ndarray) -> np.ndarray:
        words = self.words.take((grams >> 12) & (len(self.words) - 1))
        return ((words >> (grams & 63)) & (words >> ((grams >> 6) & 63)) & 1).astype(
            bool
        )


@dataclass(frozen=True)
class Tree:
    """The frequent grams of each length, starting with unigrams."""

    levels: tuple[Level, ...]

    @property
    def tokens(self) -> pd.Index:
        return self.levels[0].grams


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model: the tree of frequent grams, a table of ``rare`` grams per level, and the training corpus size."""

    tree: Tree
    rare: tuple[DataFrame, ...]
    n_tokens: int
    n_distinct: int


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return np.insert(
        words.hashes.view(np.int64), words.offsets[1:], _END
    ), words.offsets + np.arange(len(texts) + 1)


def _hash_grams(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return random_at(tokens.view(np.uint64), contexts).view(np.int64)


def _suffix_hashes(tokens: np.ndarray, max_depth: int) -> list[np.ndarray]:
    """Hash the gram ending at each token for each depth from 0, including grams that cross text boundaries."""
    hashes_by_depth = [tokens]
    for _ in range(max_depth):
        hashes_by_depth.append(_hash_grams(np.roll(hashes_by_depth[-1], 1), tokens))
    return hashes_by_depth


def _iter_grams(
    tokens: np.ndarray, offsets: np.ndarray, max_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 0, yield the grams and text indices of the tokens that have a context of that length."""
    text_ids, positions = spread(np.diff(offsets))
    for depth, grams in enumerate(_suffix_hashes(tokens, max_depth)):
        has_full_context = positions >= depth - 1 if depth > 1 else slice(None)
        yield grams[has_full_context], text_ids[has_full_context]


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _n_buckets(rows: DataFrame, n_tokens: int) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_tokens / _TOKENS_PER_BUCKET),
    )


def _pack(keys: np.ndarray, n_buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Partition ``columns`` by ``keys`` into one row of packed bytes per non-empty ``bucket``, preserving order."""
    buckets = (keys.view(np.uint64) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets)
    nonempty_buckets = np.flatnonzero(sizes)
    split_points = counts_to_offsets(sizes[nonempty_buckets])[1:]
    packed = {
        name: pa.array(
            [
                part.tobytes()
                for part in np.split(values.take(order, axis=0), split_points)[:-1]
            ],
            pa.binary(),
        )
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": pa.array(nonempty_buckets, pa.int32()), **packed})


def _unpack(
    batches: Sequence[pa.RecordBatch], name: str, dtype: type = np.int64
) -> np.ndarray:
    return np.frombuffer(
        b"".join(part.as_buffer() for batch in batches for part in batch[name]), dtype
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return each token as a ``gram`` with its count ``n``. Counts are pre-aggregated per Arrow batch."""

    def count_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            grams = np.concatenate(
                [
                    _tokenize(batch["text"][rows])[0]
                    for rows in slice_batch(batch["text"])
                ]
            )
            yield from pa.table(
                list(np.unique(grams, return_counts=True)), ["gram", "n"]
            ).to_batches(_ROWS_PER_BATCH)

    return (
        texts.mapInArrow(count_batches, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    )


def _count_grams(
    texts: DataFrame,
    depth: int,
    min_count: int,
    n_buckets: int,
    bloom_filter: Sieve,
    folder: str,
) -> DataFrame:
    """Count each ``gram`` (a ``context`` of ``depth`` tokens plus a ``token``), keeping those with ``n >= min_count``.

    A gram cannot be more frequent than its context or its suffix, so it is counted only if both pass ``bloom_filter``,
    which holds the grams that are one token shorter. If the filter is too saturated to be selective, grams are counted
    in several passes, each of which releases its shuffle files before the next begins.
    """
    n_passes = 1 if bloom_filter.is_fine else _UNFILTERED_PASSES
    n_buckets = math.ceil(n_buckets / n_passes)

    def find_candidates(
        texts: pa.Array, pass_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens, offsets = _tokenize(texts)
        suffixes = _suffix_hashes(tokens, depth - 1)[-1]
        contexts = np.roll(suffixes, 1)
        in_filter = bloom_filter.passes(suffixes)
        is_candidate = (
            in_filter
            & np.roll(in_filter, 1)
            & (spread(np.diff(offsets))[1] >= depth - 1)
        )
        if n_passes > 1:
            is_candidate &= (contexts ^ tokens) % n_passes == pass_index
        indices = np.flatnonzero(is_candidate)
        return contexts[indices], tokens[indices]

    def compute_partial_counts(batches: Batches, pass_index: int) -> Batches:
        for batch in batches:
            for rows in slice_batch(batch["text"], _TEXT_BYTES_PER_PACKING):
                chunk = batch["text"][rows]
                contexts, tokens = map(
                    np.concatenate,
                    zip(
                        *(
                            find_candidates(chunk[subslice], pass_index)
                            for subslice in slice_batch(chunk)
                        )
                    ),
                )
                grams = _hash_grams(contexts, tokens)
                order = np.argsort(grams)
                starts = _run_starts(grams[order])
                indices = order[starts]
                counts = np.diff(starts, append=len(grams))
                yield _pack(
                    grams[indices],
                    n_buckets,
                    context=contexts[indices],
                    token=tokens[indices],
                    n=counts,
                )

    def merge_bucket_counts(batches: Batches) -> Batches:
        contexts, tokens, counts = map(
            partial(_unpack, list(batches)), ("context", "token", "n")
        )
        grams = _hash_grams(contexts, tokens)
        order = np.argsort(grams)
        starts = _run_starts(grams[order])
        counts = np.add.reduceat(counts[order], starts)
        indices = order[starts[counts >= min_count]]
        columns = {
            "gram": grams[indices],
            "context": contexts[indices],
            "token": tokens[indices],
            "n": counts[counts >= min_count],
        }
        yield from pa.table(columns).to_batches(_ROWS_PER_BATCH)

    counts_by_pass = (
        texts.mapInArrow(
            partial(compute_partial_counts, pass_index=pass_index),
            "bucket int, context binary, token binary, n binary",
        )
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(merge_bucket_counts, "gram long, context long, token long, n long")
        for pass_index in range(n_passes)
    )
    return union_by_name(*(stored(counts, folder) for counts in counts_by_pass))


def _test_and_smooth(
    counts: DataFrame,
    shorter_grams: DataFrame,
    contexts: DataFrame,
    min_divergence: float,
    folder: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute a level's grams and retained contexts from its ``counts`` and the previous level's ``shorter_grams``.

    Grams are passed in and returned twice: with probabilities, and as ``contexts`` without them, which avoids a join.

    A successor of a context is ``listed`` if its divergence, over all occurrences of the context, reaches
    ``min_divergence``. The other successors share the remaining count according to the shorter context's distribution.
    The result is smoothed towards the shorter context with one pseudo-count per listed successor, so it sums to 1 and
    gives every token a non-zero probability.

    A context multiplies all probabilities by its ``backoff``, and those of listed successors also by their ``gain``.
    A gram is ``in_context`` if its context or any suffix of that context is retained; the token is counted once, by
    the ``shortest`` of those.
    """
    totals = contexts.selectExpr("gram AS context", "n AS total", "suffix AS parent")
    suffixes = shorter_grams.selectExpr(
        "context AS parent",
        "token",
        "gram AS suffix",
        "chance AS expected",
        "in_context",
    )
    tested = null_safe_join(
        null_safe_join(counts, totals, ["context"]), suffixes, ["parent", "token"]
    )
    tested = stored(
        tested.withColumn("listed", expr(_DIVERGENCE) >= min_divergence).drop("parent"),
        folder,
    )

    backoff_expr = "((total - sum(n)) / greatest(1 - sum(expected), 1e-15) + count(*)) / (total + count(*)) AS backoff"
    retained = tested.where("listed").groupBy(
        "context", "total", expr("NOT in_context AS shortest")
    )
    retained = stored(
        retained.agg(expr("count(*) AS prior"), expr(backoff_expr)).drop("total"),
        folder,
    )

    lift_expr = "(n / expected + prior) / (total + prior)"
    grams = null_safe_join(tested, retained, ["context"], "left").selectExpr(
        *counts.columns,
        "suffix",
        f"expected * IF(listed, {lift_expr}, ifnull(backoff, 1)) AS chance",
        f"IF(listed, {lift_expr} / backoff, 1) AS gain",
        "in_context OR backoff IS NOT NULL AS in_context",
    )
    return grams, tested, retained.selectExpr("context AS gram", "backoff", "shortest")


def _compute_gram_weights(grams: DataFrame, depth: int, least: int) -> DataFrame:
    """Compute each gram's contribution to a text's score, both for its last token and as the context of the next.

    Zero-weight grams are kept only if they occur ``least`` times or more, so that tasks can skip them in the join.
    """
    weights = grams.selectExpr(
        "gram",
        f"n >= {least} AS frequent",
        f"double({depth} = 0) AS n_known",
        f"IF({depth} = 0, log10(n + 1), 0) AS log_counts",
        "log10(gain * ifnull(backoff, 1)) AS log_lift",
        "double(shortest IS TRUE) AS n_in_context",
    )
    return stored(
        weights.where("frequent OR n_known > 0 OR log_lift != 0 OR n_in_context > 0")
    )


def _build_level(weighed: pa.Table | pa.RecordBatch) -> Level:
    return Level(
        pd.Index(weighed["gram"].to_numpy()),
        np.column_stack([weighed[name].to_numpy() for name in _WEIGHTS]),
    )


def fit_suffix_tree(
    docs: DataFrame, max_depth: int = 3, min_share: float = 1e-6, min_count: int = 3
) -> SuffixTreeModel:
    """Fit a suffix tree with contexts of up to ``max_depth`` tokens on the ``text`` column, in one pass per level.

    A successor is significant if it follows its context at least ``min_count`` times and listing it gains at least as
    many nats as it takes to identify a token in the corpus. ``min_share`` does not affect scores: grams that reach
    this share of all tokens are sent to every task instead of being joined. Null texts are treated as empty, duplicate
    rows are all counted, and with empty input every token has probability 1.
    """
    texts = docs.select(sanitize_text().alias("text"))
    vocabulary = stored(_count_tokens(texts))
    n_tokens, n_distinct = vocabulary.selectExpr(
        "zeroifnull(sum(n))", "count(*)"
    ).first()
    min_frequent_count = math.ceil(min_share * n_tokens)
    n_buckets = _n_buckets(texts, n_tokens)

    root_exprs = (
        "gram AS token",
        "0L AS context",
        "0L AS suffix",
        "1D AS gain",
        "false AS in_context",
    )
    grams = vocabulary.selectExpr(
        "*", *root_exprs, f"(n + 1) / {n_tokens + n_distinct + 1} AS chance"
    )
    weight_tables = []
    contexts = grams
    previous_level_stack = ExitStack()
    with ExitStack() as cleanup_stack:
        for depth in range(max_depth if n_tokens else 0):
            level_stack = cleanup_stack.enter_context(ExitStack())
            folder = level_stack.enter_context(temporary_folder(docs.sparkSession))
            bloom_filter = Sieve.of(contexts.where(f"n >= {min_count}"))
            with temporary_folder(docs.sparkSession) as counts_folder:
                counts = _count_grams(
                    texts, depth + 1, min_count, n_buckets, bloom_filter, counts_folder
                )
                longer_grams, contexts, retained = _test_and_smooth(
                    counts, grams, contexts, math.log(n_tokens), folder
                )
            weight_tables.append(
                _compute_gram_weights(
                    null_safe_join(grams, retained, ["gram"], "left"),
                    depth,
                    min_frequent_count,
                )
            )
            previous_level_stack.close()
            grams, previous_level_stack = longer_grams, level_stack
        weight_tables.append(
            _compute_gram_weights(
                grams.selectExpr("*", "1D AS backoff", "false AS shortest"),
                len(weight_tables),
                min_frequent_count,
            )
        )

    tree = Tree(
        tuple(
            _build_level(table.where("frequent").toArrow()) for table in weight_tables
        )
    )
    return SuffixTreeModel(
        tree,
        tuple(table.where("NOT frequent") for table in weight_tables),
        n_tokens,
        n_distinct,
    )


def _read(texts: pa.Array, tree: Tree) -> pa.StructArray:
    """Return each text's token count and the summed weights of its frequent grams."""
    tokens, offsets = _tokenize(texts)
    sums = np.zeros((len(texts), len(_WEIGHTS)))
    for level, (grams, text_ids) in zip(
        tree.levels, _iter_grams(tokens, offsets, len(tree.levels) - 1)
    ):
        matched_ids, weights = level.sums(grams, text_ids)
        sums[matched_ids] += weights
    return to_struct_array(n_tokens=np.diff(offsets), **dict(zip(_WEIGHTS, sums.T)))


def _sum_by_digest(weights: DataFrame) -> DataFrame:
    return weights.groupBy("digest").agg(
        *(F.sum(name).alias(name) for name in weights.columns if name != "digest")
    )


def _add_up(digests: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``digests`` and the sum of ``weights`` for each."""
    order = np.argsort(digests, kind="stable")
    starts = _run_starts(digests[order])
    return digests[order[starts]], np.add.reduceat(weights.take(order, axis=0), starts)


def _unpack_weights(batches: Sequence[pa.RecordBatch]) -> np.ndarray:
    return _unpack(batches, "value", np.float64).reshape(-1, len(_WEIGHTS))


def _sum_bucket_weights(batches: Batches) -> Batches:
    """Merge a bucket's packed partial sums into one row per digest, keeping only the running sums in memory."""
    digests = np.empty(0, np.int64)
    sums = np.empty((0, len(_WEIGHTS)))
    for batch in batches:
        digests = np.concatenate([digests, _unpack([batch], "digest")])
        digests, sums = _add_up(
            digests, np.concatenate([sums, _unpack_weights([batch])])
        )
    yield from pa.table([digests, *sums.T], ["digest", *_WEIGHTS]).to_batches(
        _ROWS_PER_BATCH
    )


def _join_rare_gram_weights(
    texts: DataFrame,
    model: SuffixTreeModel,
    bloom_filters: dict[int, Sieve],
    n_buckets: int,
) -> DataFrame:
    """Sum the weights of the rare grams in ``texts`` by ``digest``, for the depths in ``bloom_filters``.

    This is a shuffle hash join: each task holds one bucket of the weight table (the build side) and streams that
    bucket's grams from the texts (the probe side). A text gets a partial sum from every bucket that holds one of its
    grams, so the partial sums are packed like the probes and shuffled by digest. Only their total becomes a row.

    Each hash is XORed with its depth, because the grams of an empty text have the same hash at every depth.
    """
    frequent = {depth: model.tree.levels[depth].grams for depth in bloom_filters}
    rare = union_by_name(
        *(
            model.rare[depth].withColumn("gram", expr(f"gram ^ {depth}"))
            for depth in bloom_filters
        )
    )

    def pack_build_side(batches: Batches) -> Batches:
        for level in map(_build_level, batches):
            yield _pack(
                level.grams.values,
                n_buckets,
                gram=level.grams.values,
                value=level.weights,
            )

    def iter_probes(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in slice_batch(batch["text"]):
            for depth, (grams, text_ids) in enumerate(
                _iter_grams(*_tokenize(batch["text"][rows]), max(bloom_filters))
            ):
                if depth in bloom_filters:
                    indices = np.flatnonzero(bloom_filters[depth].passes(grams))
                    indices = indices[frequent[depth].get_indexer(grams[indices]) < 0]
                    yield grams[indices] ^ depth, batch["digest"][rows].to_numpy()[
                        text_ids[indices]
                    ]

    def pack_probe_side(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_batch(batch["text"], _TEXT_BYTES_PER_PACKING):
                grams, digests = map(np.concatenate, zip(*iter_probes(batch[rows])))
                order = np.argsort(digests, kind="stable")
                yield _pack(
                    grams[order], n_buckets, gram=grams[order], value=digests[order]
                )

    def join_bucket(batches: Batches) -> Batches:
        build_batches, level = [], None
        for batch in batches:
            if n_build_rows := batch["asks"].false_count:
                build_batches.append(batch[:n_build_rows])
            if n_build_rows < len(batch):
                level = level or Level(
                    pd.Index(_unpack(build_batches, "gram")),
                    _unpack_weights(build_batches),
                )
                probes = (
                    _unpack([batch[n_build_rows:]], name) for name in ("gram", "value")
                )
                digests, sums = _add_up(*level.sums(*probes))
                yield _pack(digests, n_buckets, digest=digests, value=sums)

    packed_schema = "bucket int, gram binary, value binary"
    build_side = rare.mapInArrow(pack_build_side, packed_schema).withColumn(
        "asks", lit(False)
    )
    both_sides = build_side.union(
        texts.mapInArrow(pack_probe_side, packed_schema).withColumn("asks", lit(True))
    )
    buckets = both_sides.repartitionById(n_buckets, "bucket").sortWithinPartitions(
        "asks"
    )
    partial_sums = buckets.mapInArrow(
        join_bucket, "bucket int, digest binary, value binary"
    )
    return stored(
        partial_sums.repartitionById(n_buckets, "bucket").mapInArrow(
            _sum_bucket_weights, f"digest long, {_SUMS}"
        )
    )


def score_texts(
    docs: DataFrame, model: SuffixTreeModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score the full ``text`` of each row of ``docs``, passing through the columns in ``keep``.

    ``score`` is the log10 probability under the tree, and ``base_score`` is the same under the root (unigram) model.
    Of the ``n_tokens``, ``n_known`` occur in the training corpus and ``n_in_context`` follow a retained context. A null
    or empty text consists of only the end token. Duplicate rows are preserved, and other columns are ignored.
    """
    digest = xxhash64(sanitize_text()).alias("digest")
    frequent_sums_col = batch_udf(
        partial(_read, tree=model.tree), f"n_tokens long, {_SUMS}"
    )(sanitize_text())
    frequent_sums = stored(
        docs.select(
            struct(*keep).alias("kept"), digest, frequent_sums_col.alias("reading")
        )
    )

    texts = docs.select(digest, sanitize_text().alias("text"))
    n_buckets = _n_buckets(docs, model.n_tokens)
    partial_sums = frequent_sums.selectExpr("digest", "1L AS copies", "reading.*")
    bloom_filters = {
        depth: Sieve.of(rare)
        for depth, rare in enumerate(model.rare)
        if not rare.isEmpty()
    }
    # Levels with a selective Bloom filter shuffle little and share a pass. The rest run one at a time to limit disk use.
    selective_filters = {
        depth: bloom_filter
        for depth, bloom_filter in bloom_filters.items()
        if bloom_filter.is_fine
    }
    for filter_group in filter(
        None,
        [
            selective_filters,
            *(
                {depth: bloom_filters[depth]}
                for depth in bloom_filters
                if depth not in selective_filters
            ),
        ],
    ):
        partial_sums = union_by_name(
            partial_sums, _join_rare_gram_weights(texts, model, filter_group, n_buckets)
        )

    base_score_expr = (
        f"log_counts - n_tokens * log10({model.n_tokens + model.n_distinct + 1})"
    )
    return null_safe_join(
        frequent_sums.drop("reading"), _sum_by_digest(partial_sums), ["digest"]
    ).selectExpr(
        "kept.*",
        *(
            f"bigint({name}) DIV copies AS {name}"
            for name in ("n_tokens", "n_known", "n_in_context")
        ),
        f"({base_score_expr}) / copies AS base_score",
        f"({base_score_expr} + log_lift) / copies AS score",
    )
