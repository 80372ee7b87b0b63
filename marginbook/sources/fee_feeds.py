"""Parsing and validation of the business-payments system's raw fee feeds, where all numbers arrive as strings."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from marginbook.functions.money import FEE, LINE_AMOUNT, LINE_TOTAL, parse_fee, total
from marginbook.scratch import new_scratch_path
from marginbook.sources.catalog import Sources
from marginbook.storage.table import open_table

FEE_COLUMNS = {
    "bankpaymenttransactions": ("processorfees", "platformfees"),
    "bankpayments": ("discount", "vat", "fees"),
    "disbursementtransactions": (
        "employeefees",
        "fees",
        "employeefeesvat",
        "transactionfeesvat",
        "employeefeesdiscount",
        "transactionfeesdiscount",
    ),
}


def parse_fees(df: DataFrame, columns: Sequence[str], dtype: str = FEE) -> DataFrame:
    """Parse ``columns`` as numbers (null if malformed), keeping each raw string as ``<column>_text``."""
    return df.selectExpr(
        *(
            f"{parse_fee(name, dtype)} AS {name}" if name in columns else name
            for name in df.columns
        ),
        *(f"{name} AS {name}_text" for name in columns),
    )


def has_malformed_fees(*columns: str) -> str:
    """Build a SQL predicate on ``parse_fees`` output that is true if any column failed to parse. Nulls are valid."""
    return "({})".format(
        " OR ".join(f"{name} IS NULL AND {name}_text IS NOT NULL" for name in columns)
    )


def split_feed(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a feed into typed valid rows and raw quarantined rows with an added ``faulty_columns`` array."""
    parsed_df = parse_fees(df, columns, LINE_AMOUNT)
    malformed_cols_sql = ", ".join(
        f"IF({has_malformed_fees(name)}, '{name}', NULL)" for name in columns
    )
    quarantined_df = parsed_df.filter(has_malformed_fees(*columns)).selectExpr(
        *(f"{name}_text AS {name}" if name in columns else name for name in df.columns),
        f"array_compact(array({malformed_cols_sql})) AS faulty_columns",
    )
    return (
        parsed_df.filter(f"NOT {has_malformed_fees(*columns)}").select(*df.columns),
        quarantined_df,
    )


def _build_column_report(
    feed: str, typed_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    combined_df = typed_df.unionByName(
        quarantined_df.select("faulty_columns"), allowMissingColumns=True
    )
    column_stats = [
        struct(
            lit(feed).alias("feed"),
            lit(name).alias("column_name"),
            expr("count_if(faulty_columns IS NULL) AS accepted_rows"),
            expr("count(faulty_columns) AS quarantined_rows"),
            expr(f"count_if(array_contains(faulty_columns, '{name}')) AS junk_values"),
            expr(f"count_if(faulty_columns IS NULL AND {name} IS NULL) AS null_values"),
            total(name, LINE_TOTAL).alias("total"),
        )
        for name in FEE_COLUMNS[feed]
    ]
    return combined_df.agg(array(*column_stats).alias("lines")).select(inline("lines"))


def load_typed_feeds(sources: Sources, target_dir: str) -> DataFrame:
    """Publish each feed as ``typed/<feed>`` and ``quarantine/<feed>``, and return quality metrics per fee column.

    The load is idempotent: a rerun overwrites both tables.
    """
    reports = []
    for feed, columns in FEE_COLUMNS.items():
        typed_df, quarantined_df = (
            open_table(sources.spark, f"{target_dir}/{subdir}/{feed}")
            .overwrite(df)
            .publish()
            .rows()
            for subdir, df in zip(
                ("typed", "quarantine"), split_feed(sources[feed], columns)
            )
        )
        reports.append(_build_column_report(feed, typed_df, quarantined_df))
    return reduce(DataFrame.union, reports)


def fee_feed_typed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the three fee feeds, quarantining malformed rows that would fail a build."""
    return load_typed_feeds(
        Sources.from_folder(spark, source_dir), new_scratch_path(spark, "fee-feeds")
    )
