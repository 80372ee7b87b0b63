"""Test helpers for building source tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from hashlib import md5
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginbook.sources.catalog import SCHEMAS, TRANSACTIONS, Sources

POSTED = "TransactionStatus_POSTED"
ADVISED = "TransactionStatus_PENDING_ADVICE"
PENDING = "TransactionStatus_PENDING"
FAILED = "TransactionStatus_FAILED"
ON_US = "TransactionDomains_ON_US"
OFF_US = "TransactionDomains_OFF_US"
LARGE_ROW_COUNT = 20_000


def kind(short_name: str) -> str:
    return f"TransactionTypes_{short_name}"


def transaction(name: str, short_type: str = "TOP_UP", **columns) -> dict:
    """Build a settled on-us transaction with a details ID and reference derived from ``name``."""
    return {
        "id": name,
        "txndetailsid": f"details-{name}",
        "transactionreference": f"reference-{name}",
        "txntype": kind(short_type),
        "transactiondomain": ON_US,
        "transactionstatus": POSTED,
        "isreversedflag": False,
        "transaction_createdat_local": datetime(2024, 3, 5, 10, 30, 45),
        "loaddate": datetime(2024, 3, 5, 12),
        **columns,
    }


def make_rows(table: str, *values: Sequence) -> list[dict]:
    """Build row dicts from values in the table's column order. Trailing nulls may be omitted."""
    return [dict(zip(StructType.fromDDL(SCHEMAS[table]).names, row)) for row in values]


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write one Parquet file for a source table. Missing columns are null, and decimals may be passed as strings."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    assert all(set(row) <= set(schema.names) for row in rows)
    typed_rows = [
        {
            name: (
                Decimal(value) if name in decimal_cols and value is not None else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all source tables, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def make_sources(
    spark: SparkSession, folder: Path, transactions: Sequence[Mapping], **tables
) -> Sources:
    return Sources.from_folder(
        spark, write_tables(folder, transactions_dimension=transactions, **tables)
    )


def make_large_sources(spark: SparkSession, folder: Path) -> Sources:
    """Build sources with ``LARGE_ROW_COUNT`` synthetic top-ups, 20 per wallet, using incompressible keys."""

    def hash_key(*parts: object) -> str:
        return md5(repr(parts).encode()).hexdigest()

    wallets = [
        (hash_key("version", n), hash_key("wallet", n), str(n), None, None, True)
        for n in range(LARGE_ROW_COUNT // 20)
    ]
    rows = [
        transaction(
            hash_key(n),
            txndetailsid=str(n),
            walletdetailsid=hash_key("wallet", n % len(wallets)),
            service_fees="1",
        )
        for n in range(LARGE_ROW_COUNT)
    ]
    return make_sources(
        spark,
        folder,
        rows,
        wallets_dimension=make_rows("wallets_dimension", *wallets),
        clients_dimension=make_rows(
            "clients_dimension", ("client", "1", None, None, True)
        ),
        employees_dimension=make_rows(
            "employees_dimension", ("job", "1", "1", datetime.min, datetime.max, True)
        ),
    )


def read_rows(folder: str | Path, table: str = TRANSACTIONS) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def read_settled_transactions(folder: str | Path) -> list[dict]:
    """Return the latest record of each transaction if it is settled, without using Spark."""
    sorted_rows = sorted(
        read_rows(folder), key=lambda row: row["loaddate"] or datetime.min
    )
    latest_by_id = {row["id"]: row for row in sorted_rows}
    return [
        row
        for row in latest_by_id.values()
        if row["transactionstatus"] in (POSTED, ADVISED)
    ]


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


@contextmanager
def database(folder: str | Path) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        yield connection


def assert_matches_sql(
    result_df: DataFrame, sql: str, folder: str, ignore_columns: Sequence[str] = ()
) -> None:
    """Assert that column names, types and rows, including duplicates, match the DuckDB query result."""
    with database(folder) as connection:
        connection.register("actual", result_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual, expected = connection.sql("FROM actual"), connection.sql(
            "FROM expected"
        )
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        select_list = ", ".join(
            f'round("{name}", 9)' if dtype == "double" else f'"{name}"'
            for name, dtype in result_df.dtypes
            if name not in ignore_columns
        )
        actual_rows, expected_rows = (
            Counter(connection.sql(f"SELECT {select_list} FROM {table}").fetchall())
            for table in ("actual", "expected")
        )
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes Spark writes while ``action`` runs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows Spark reads from tables while ``action`` runs, excluding checkpoint reads."""
    context = spark.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )
