"""Corpus preprocessing: quality filtering, line and near-duplicate deduplication, decontamination and tokenization.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory, which contains the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, regardless of column
names. Every stage handles empty input, nulls in any column, and duplicate rows and ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from marginbook.llm.bpe import Vocabulary, encode
from marginbook.llm.classifier import fit_classifier, labelled_examples
from marginbook.llm.decontamination import drop_contaminated
from marginbook.llm.line_runs import drop_repeated_lines
from marginbook.llm.near_duplicates import drop_near_duplicates
from marginbook.llm.quality import drop_low_quality
from marginbook.llm.queries import VOCABULARY_FILE
from marginbook.llm.tables import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or rejected by a classifier trained on ``labels``."""
    examples = labelled_examples(docs, read_table(spark, sf_dir, "labels"), ["quality"])
    return drop_low_quality(docs, fit_classifier(examples, "quality"))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line, drop documents with only duplicate lines, and recompute ``n_chars``."""
    deduped = drop_repeated_lines(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Null and empty texts count as duplicates of each other."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the token ``ids`` for each row. Null and empty texts produce no tokens."""
    encoded = encode(docs.select("doc_id", "text"), Vocabulary(VOCABULARY_FILE))
    return encoded.selectExpr("doc_id", "bigint(size(ids)) AS n_tokens", "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
