"""Synthetic test data, and brute-force reference implementations of logic shared by several operators."""

import random
import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "item",
    "spans",
    "covered",
    "start",
    "leader",
    "first",
    "number",
    "_",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r ",
    "one",
    "two words",
    "ÉCOLE école İ ΟΔΟΣ x 漢字 😀",
    "a\x00b\x0bc\x0cd\x1ce",
)


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def documents(
    spark: SparkSession,
    rows: Sequence[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), *extra_columns
    )


def preserves_extra_columns(rows: Sequence) -> bool:
    return all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)


def make_random_words(count: int, seed: object, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_random_text(count: int, seed: object) -> str:
    return " ".join(make_random_words(count, seed))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def count_shingles(words: Sequence[str], width: int = 5) -> Counter:
    width = min(width, len(words))
    return Counter(
        tuple(words[start : start + width])
        for start in range(len(words) - width + 1)
        if words
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = (left & right).total()
    return (
        intersection / (left.total() + right.total() - intersection)
        if left or right
        else 1.0
    )


def brute_force_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component, by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def count_python_operators(df: DataFrame) -> int:
    return len(
        re.findall(
            "EvalPython|InArrow|InPandas",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )


def count_shuffles(df: DataFrame) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")
