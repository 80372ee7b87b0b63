"""Queries that run the operators with production settings on the tables in a corpus directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession

from marginbook.llm.bpe import Vocabulary, encode_and_decode
from marginbook.llm.classifier import fit_classifier, labelled_examples
from marginbook.llm.decontamination import mark_leaks
from marginbook.llm.line_runs import remove_repeated_lines
from marginbook.llm.main_text import extract_main_text
from marginbook.llm.near_duplicates import cluster_near_duplicates
from marginbook.llm.passages import remove_repeated_passages
from marginbook.llm.quality import MEASURES, evaluate_quality
from marginbook.llm.suffix_tree import fit_suffix_tree, score_texts
from marginbook.llm.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"

# DuckDB reference query for ``texts_without_repeated_lines``. It compares every line and pair of consecutive lines.
TEXTS_WITHOUT_REPEATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines)
    WHERE bare != ''
), runs AS (
    SELECT doc_id, number AS first, number AS last, [bare] AS run FROM filled
    UNION ALL
    SELECT doc_id, number, lead(number) OVER text, [bare, lead(bare) OVER text] FROM filled
    WINDOW text AS (PARTITION BY doc_id ORDER BY number)
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS number, true AS gone
    FROM (FROM runs WHERE last IS NOT NULL QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1)
), rebuilt AS (
    SELECT doc_id, count(gone) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")


def texts_without_repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words from each document and report the removed spans."""
    return remove_repeated_passages(_read_texts(spark, corpus_dir))


def texts_without_repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove previously seen lines and line sequences from each document and count the removed lines."""
    return remove_repeated_lines(_read_texts(spark, corpus_dir)).select(
        "doc_id", "text", "n_removed_lines"
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing up to 20% of an item's words to differ."""
    flagged_docs = mark_leaks(
        _read_texts(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    return flagged_docs.selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "size(leaks) AS n_leaks", "leaks"
    )


def duplicate_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(_read_texts(spark, corpus_dir))


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree model, holding out 1/7 of them from training."""
    docs = _read_texts(spark, corpus_dir).selectExpr(
        "*", "crc32(string(doc_id)) % 7 <=> 2 AS held_out"
    )
    model = fit_suffix_tree(docs.filter("NOT held_out"))
    return score_texts(docs, model, keep=["doc_id", "held_out"]).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "n_in_context",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality measures and filter result. Toxic documents are flagged but not rejected."""
    docs = _read_texts(spark, corpus_dir)
    examples = labelled_examples(
        docs, read_table(spark, corpus_dir, "labels"), ["quality", "toxic"]
    )
    quality_classifier = fit_classifier(examples, "quality")
    toxicity_classifier = fit_classifier(examples, "toxic")
    return evaluate_quality(
        docs, quality_classifier, toxic_probability=toxicity_classifier
    ).selectExpr(
        "doc_id",
        *MEASURES,
        "base_failed",
        "kept",
        "quality_probability",
        "toxic_probability",
        "toxic_probability > 0.5 AS toxic",
    )


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        _read_texts(spark, corpus_dir), Vocabulary(VOCABULARY_FILE)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")
