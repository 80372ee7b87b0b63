"""Deduplicate runs of lines by winnowing, using only built-in Spark functions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (SIGMOD 2003). The
minimum line hash in each window of ``min_run`` lines is a fingerprint, so two identical runs of that length always
share one at the same offset. Positions are joined on fingerprint, and those whose fingerprint occurs more than once
are extended backwards and forwards.

A fingerprint can be a hot key, such as a line found in a third of all documents, so positions are not compared
pairwise. Each is expanded independently into every ``min_run``-line window containing it, and identical windows match.
Overlapping matches are merged to recover the full duplicate run.

If ``min_run`` is not set, duplicates of any length are removed: runs are winnowed with a two-line window, and single
lines are found by an exact pass over all line hashes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, zeroifnull

from marginbook.llm.documents import (
    join_findings,
    document_key,
    find_duplicate_spans,
    merge_spans,
    unpack_rows,
)
from marginbook.llm.tables import stored
from marginbook.operators.joins import null_safe_join

_HASHED_LINES = r"""
    filter(
        transform(split(text, '\n'), (line, n) -> struct(n AS number, xxhash64(btrim(line, ' \t\r')) AS hash)),
        line -> line.hash != xxhash64(''))"""

# The outer ``transform`` only binds ``lines``, so each text is split once rather than once per span.
_REMAINING_TEXT = r"""
    IF(spans IS NULL, row.text, transform(array(split(row.text, '\n')), lines -> array_join(flatten(zip_with(
        array_prepend(spans.end, 0),
        array_append(spans.start, size(lines)),
        (first, last) -> slice(lines, first + 1, last - first))), '\n'))[0])"""


def _hash_lines(docs: DataFrame) -> DataFrame:
    return stored(docs.select(document_key(), expr(_HASHED_LINES).alias("lines")))


def compute_fingerprints(docs: DataFrame, min_run: int) -> DataFrame:
    """Return each selected position's ``doc``, ``fingerprint`` and the lines sharing a window with it (``around``)."""
    return _winnow(_hash_lines(docs), min_run)


def _winnow(hashed: DataFrame, min_run: int) -> DataFrame:
    window = f"slice(lines, first, {min_run}).hash"
    min_position = f"first - 1 + int(array_position({window}, array_min({window})))"
    positions = f"array_distinct(transform(sequence(1, size(lines) - {min_run} + 1), first -> {min_position}))"
    context = f"slice(lines, greatest(at - {min_run}, 0) + 1, least(at, {min_run}) + {min_run} - 1)"
    return hashed.filter(f"size(lines) >= {min_run}").selectExpr(
        "doc",
        f"inline(transform({positions}, at -> struct(lines[at - 1].hash AS fingerprint, {context} AS around)))",
    )


def _find_duplicate_runs(hashed: DataFrame, min_run: int) -> DataFrame:
    positions = _winnow(hashed, min_run)
    duplicate_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    windows = f"transform(sequence(1, size(around) - {min_run} + 1), first -> slice(around, first, {min_run}))"
    candidates = (
        null_safe_join(positions, duplicate_fingerprints, ["fingerprint"], "left_semi")
        .selectExpr("doc", "fingerprint", f"explode({windows}) AS run")
        .filter("array_min(run.hash) = fingerprint")
        .selectExpr(
            "doc",
            "run[0].number AS start",
            "array_max(run.number) + 1 AS end",
            "xxhash64(run.hash) AS lines",
        )
    )
    return find_duplicate_spans(stored(candidates), "lines")


def _find_duplicate_lines(hashed: DataFrame) -> DataFrame:
    lines = hashed.selectExpr("doc", "inline(lines)").selectExpr(
        "doc", "number AS start", "number + 1 AS end", "hash"
    )
    return find_duplicate_spans(lines, "hash")


def find_repeated_line_spans(docs: DataFrame, min_run: int | None = None) -> DataFrame:
    """Return the duplicate line ``spans`` and the number of lines ``covered`` for each ``doc`` that has any."""
    if min_run is not None and min_run < 1:
        raise ValueError("a run has at least one line")
    hashed = _hash_lines(docs)
    duplicates = (
        _find_duplicate_runs(hashed, min_run)
        if min_run
        else _find_duplicate_runs(hashed, 2).unionByName(_find_duplicate_lines(hashed))
    )
    return stored(merge_spans(duplicates))


def remove_repeated_lines(docs: DataFrame, min_run: int | None = None) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping all rows and adding ``n_removed_lines`` and ``removed``.

    A line is removed if it appeared earlier, in the same document or a preceding one. If ``min_run`` is set, it must be
    part of a duplicate run of at least that many lines. Lines are trimmed before comparison. Blank lines are ignored
    when matching, but are removed along with a run that encloses them. ``removed`` lists line ranges (zero-based
    ``start``, exclusive ``end``), each with the ``source_id`` of a document where some of its lines first appear.

    Text without duplicates is returned unchanged, even if null or empty. Duplicate rows count as one document and get
    the same result. Other columns pass through unless they collide with an output column. Empty input returns no rows.
    """
    return unpack_rows(
        join_findings(docs, find_repeated_line_spans(docs, min_run)),
        text=expr(_REMAINING_TEXT),
        n_removed_lines=zeroifnull("covered"),
        removed=coalesce("spans", array()),
    )


def drop_repeated_lines(docs: DataFrame, min_run: int | None = None) -> DataFrame:
    """Deduplicate like ``remove_repeated_lines``, but add no columns and drop documents that become blank."""
    deduped = join_findings(docs, find_repeated_line_spans(docs, min_run)).withColumn(
        "remains", expr(_REMAINING_TEXT)
    )
    return unpack_rows(
        deduped.filter(r"spans IS NULL OR remains RLIKE '\\S'"), text=col("remains")
    )
