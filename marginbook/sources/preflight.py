"""Schema validation and key profiling for all sources before a load."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, expr, lit
from pyspark.sql.types import StructType

from marginbook.functions.hashing import fingerprint
from marginbook.operators.unions import union_by_name
from marginbook.sources.catalog import SCHEMAS, Sources
from marginbook.storage.schemas import ContractViolation, find_schema_mismatches


def verify_sources(sources: Sources) -> None:
    """Raise a single ``ContractViolation`` listing any unreadable tables, missing columns and type mismatches.

    Extra columns are allowed.
    """
    violations = {}
    for table, ddl in SCHEMAS.items():
        try:
            actual = sources[table].schema
        except AnalysisException as error:
            violations[table] = f"cannot be read ({error.getCondition()})"
            continue
        for column, message in find_schema_mismatches(
            actual, StructType.fromDDL(ddl), allow_extra=True
        ).items():
            violations[f"{table}.{column}"] = message
    if violations:
        raise ContractViolation(violations)


def profile_source_keys(sources: Sources) -> DataFrame:
    """Count total rows, distinct rows, null keys and duplicate keys for each source, including empty ones.

    Rows with the same key are compared by a 128-bit hash to avoid shuffling wide rows.
    """
    # Add an uncounted placeholder row per table so that empty tables appear in the report.
    dfs = [
        sources.spark.range(1).select(explode(lit(list(SCHEMAS))).alias("table_name"))
    ]
    for table, ddl in SCHEMAS.items():
        df, key_col = sources[table], ddl.split()[0]
        hash_exprs = (
            f"{fingerprint((f'`{name}`' for name in df.columns), seed)} AS hash_{seed}"
            for seed in (1, 2)
        )
        dfs.append(
            df.selectExpr(
                f"'{table}' AS table_name", f"string({key_col}) AS key", *hash_exprs
            )
        )
    key_counts_df = (
        union_by_name(*dfs)
        .groupBy("table_name", "key")
        .agg(
            count("hash_1").alias("key_rows"),
            count_distinct("hash_1", "hash_2").alias("distinct_rows"),
        )
    )
    return key_counts_df.groupBy("table_name").agg(
        F.sum("key_rows").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        expr("sum(IF(key IS NULL, key_rows, 0)) AS null_keys"),
        expr("count_if(key IS NOT NULL AND key_rows > 1) AS repeated_keys"),
        expr("max(IF(key IS NULL, 0, key_rows)) AS largest_key_rows"),
    )


def source_preflight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the stored schemas of the twelve sources, and report their row counts and key quality."""
    sources = Sources.as_stored(spark, source_dir)
    verify_sources(sources)
    return profile_source_keys(sources)
