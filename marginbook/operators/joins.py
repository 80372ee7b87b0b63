"""Joins optimised for skewed keys, frequent null keys and highly selective lookups in large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnull, lit

from marginbook.functions.hashing import fingerprint
from marginbook.operators.sizes import memory_size_expr, fits_broadcast, is_small
from marginbook.scratch import materialize_measured

# Bloom filter sizing: target keys per 64-bit word, with the word count capped so it can always be broadcast.
_KEYS_PER_WORD = 6
_MAX_WORDS = 1 << 20
# At this many keys per word, the false positive rate is about 10%.
_MAX_KEYS_PER_WORD = 12
# Hashes used only to find candidates are truncated to this many bits to reduce shuffle size.
_CANDIDATE_BITS = 40


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its files are small; larger tables use a shuffle join.

    Intended for tariffs and calendars, whose low-cardinality keys partition poorly.
    """
    return broadcast(table) if is_small(table) else table


def broadcast_if_fits(table: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size measured with ``memory_size_expr`` is within the broadcast limit."""
    return broadcast(table) if fits_broadcast(measured_bytes) else table


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt: str,
    condition: str = "true",
    how: str = "left",
) -> DataFrame:
    """Left, semi or anti join on ``key`` and an optional extra ``condition``. Null keys never match.

    In a shuffle, rows with a null key are distributed by their ``salt`` column so they do not all land in one
    partition. Adaptive query execution (AQE) splits the partitions of skewed keys.
    """
    right_key = f"_right_{key}"
    join_condition = f"xxhash64(ifnull({key}, {salt})) = xxhash64({right_key}) AND {key} = {right_key} AND ({condition})"
    return rows.join(
        table.withColumnRenamed(key, right_key), expr(join_condition), how
    ).drop(right_key)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the ``on`` columns using null-safe equality, keeping the left side's join keys.

    Also use this to join rows to an aggregate on the same key. With plain equality Spark would reuse the
    aggregate's partitioning, and AQE cannot split a skewed partition unless both sides of the join come
    directly from a shuffle. Null-safe keys are hashed differently, which forces that shuffle on both sides.
    """
    right_keys = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def _apply_bloom_filter(
    rows: DataFrame, digest: str, digests: DataFrame, count: int, flag: str
) -> DataFrame:
    """Add a ``flag`` column indicating whether the SQL expression ``digest`` may match a ``_digest`` in ``digests``.

    ``count`` is the number of digests and determines the filter size.
    """
    word_index = f"shiftrightunsigned(_digest, 18) % {min(count // _KEYS_PER_WORD + 1, _MAX_WORDS)}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    bloom_filter = digests.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    joined = rows.withColumn("_digest", expr(digest)).join(
        broadcast(bloom_filter), expr(f"{word_index} = _word"), "left"
    )
    return joined.withColumn(
        flag, expr(f"(({bitmask}) & ~zeroifnull(_bits)) = 0")
    ).drop("_digest", "_word", "_bits")


def flag_possible_matches(
    rows: DataFrame, keys: DataFrame, flag: str, count: int | None = None
) -> DataFrame:
    """Add a ``flag`` column marking rows that may match a row of ``keys``, without shuffling ``rows``.

    Uses a size-capped Bloom filter, joined as a table of 64-bit words, so there may be false positives but no false
    negatives. Apply it before an exact join to keep most non-matching rows out of the shuffle. If the keys exceed the
    filter's capacity, they are first reduced to those whose hash occurs in ``rows``; if too many remain, the false
    positive rate rises. Pass the key ``count``, if known, to avoid an extra scan of ``keys``.
    """
    if not set(keys.dtypes) <= set(rows.dtypes):
        # Equal values of different types hash differently, so treat every row as a candidate.
        return rows.withColumn(flag, lit(True))
    digest = fingerprint(f"`{name}`" for name in keys.columns)
    digests = keys.selectExpr(f"{digest} AS _digest", "true AS _wanted")
    count = keys.count() if count is None else count
    if count > _MAX_KEYS_PER_WORD * _MAX_WORDS:
        grouped_digests = digests.union(rows.selectExpr(digest, "false")).groupBy(
            "_digest"
        )
        common_digests = (
            grouped_digests.agg(expr("min(_wanted) != max(_wanted) AS common"))
            .filter("common")
            .drop("common")
        )
        digests, metrics = materialize_measured(common_digests, digests="count(*)")
        count = metrics["digests"]
    return _apply_bloom_filter(rows, digest, digests, count, flag)


def flag_possible_duplicates(rows: DataFrame, **columns: str) -> DataFrame:
    """Flag possible duplicates for each ``flag=column`` argument, shuffling only truncated hashes.

    A flag is true whenever another row has the same value in that column, including null. False positives are possible.
    """
    flagged = rows
    for flag, column in columns.items():
        digest = f"shiftrightunsigned(xxhash64(`{column}`), {64 - _CANDIDATE_BITS})"
        duplicate_digests = (
            rows.groupBy(expr(f"{digest} AS _digest"))
            .count()
            .filter("count > 1")
            .drop("count")
        )
        digests, metrics = materialize_measured(duplicate_digests, digests="count(*)")
        flagged = _apply_bloom_filter(
            flagged, digest, digests, metrics["digests"], flag
        )
    return flagged


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` that match a row of ``keys`` on all key columns, using null-safe equality.

    A plain semi join starts shuffling all of ``rows`` before the size of ``keys`` is known. Materializing the keys
    first lets their min/max range be pushed down to the scan for file skipping. Small key sets are then broadcast;
    otherwise ``flag_possible_matches`` prefilters the rows before the shuffle.
    """
    key_columns = keys.columns
    if is_small(rows):
        return null_safe_join(rows, keys.distinct(), key_columns, "left_semi")
    bounds = {
        f"{agg}_{name}": f"string({agg}({name}))"
        for name in key_columns
        for agg in ("min", "max")
    }
    keys, metrics = materialize_measured(
        keys.distinct(), size=memory_size_expr(key_columns), **bounds
    )
    for name, dtype in keys.dtypes:
        low, high = (
            lit(metrics[f"{agg}_{name}"]).cast(dtype) for agg in ("min", "max")
        )
        rows = rows.filter(col(name).between(low, high) | isnull(name))
    if not fits_broadcast(metrics["size"]):
        rows = (
            flag_possible_matches(rows, keys, "_likely")
            .filter("_likely")
            .drop("_likely")
        )
    return null_safe_join(
        rows, broadcast_if_fits(keys, metrics["size"]), key_columns, "left_semi"
    )
