"""Helpers for identifying and ordering documents, and for joining results back to their rows.

A document table has ``doc_id``, ``text`` and any other columns. Operators never assume ``doc_id`` is non-null or
unique: rows with the same id and text are one document and get the same result. Documents are ordered by id, nulls
last, with ties broken by a hash of the text. Null text is treated as empty.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    struct,
)

from marginbook.operators.joins import null_safe_join


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(column, lit("")))


def document_key() -> Column:
    """Return the ``doc`` struct used as a document's join and sort key. Its ``id`` field is the ``doc_id``."""
    return expr(
        "struct(doc_id IS NULL AS anonymous, doc_id AS id, xxhash64(ifnull(text, '')) AS digest) AS doc"
    )


def with_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each document's ``text`` to ``df`` on the ``doc`` key."""
    texts = docs.select(document_key(), sanitize_text().alias("text")).dropDuplicates(
        ["doc"]
    )
    return texts.join(df, "doc")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Nest each row of ``docs`` in a ``row`` struct to avoid column name collisions, and add its ``doc`` key."""
    return docs.select(struct("*").alias("row"), document_key())


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join the packed ``docs`` to ``findings`` on the ``doc`` key.

    Findings grow with the corpus and expand to many times their stored size, so they are never broadcast. A shuffle
    hash join avoids sorting the texts.
    """
    return null_safe_join(
        pack_rows(docs), findings.hint("shuffle_hash"), ["doc"], "left"
    )


def unpack_rows(packed: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct created by ``pack_rows``, adding or replacing the given ``columns``."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def find_duplicate_spans(
    spans: DataFrame, key: str, order: str = "doc, start"
) -> DataFrame:
    """Return all but the first span (``doc``, ``start``, ``end``) per ``key``; ``source_id`` is the first's doc id."""
    originals = (
        spans.groupBy(key)
        .agg(expr(f"min(struct({order})) AS first"), expr("count(*) AS n"))
        .filter("n > 1")
    )
    duplicates = null_safe_join(spans, originals, [key]).filter(
        f"struct({order}) != first"
    )
    return duplicates.selectExpr("doc", "start", "end", "first.doc.id AS source_id")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per ``doc`` with its sorted ``spans``.

    End offsets are exclusive. A merged span keeps the smallest ``source_id`` of its parts.
    """
    window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.groupBy("doc", "start", "end")
        .agg(F.min("source_id").alias("source_id"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy("doc", "run")
        .agg(
            expr(
                "struct(min(start) AS start, max(end) AS end, min(source_id) AS source_id) AS span"
            )
        )
        .groupBy("doc")
        .agg(
            expr("sort_array(collect_list(span)) AS spans"),
            expr("sum(span.end - span.start) AS covered"),
        )
    )
