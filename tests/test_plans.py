"""Test the query plan properties that keep jobs fast on large, skewed data."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from marginbook.operators import joins, sizes
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.plans.costs import cost_bill_share
from marginbook.plans.fact import (
    materialize_book_totals,
    build_fact,
    count_line_totals,
    join_with_totals,
    transaction_profit,
)
from marginbook.plans.keys import resolve_keys
from marginbook.sources.catalog import TRANSACTIONS, Sources
from tests.support import OFF_US, configured, make_sources, make_rows, transaction

pytestmark = pytest.mark.slow

# Lower the thresholds so that Spark plans a few thousand rows like a large table.
LOW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}


def get_final_plan(df):
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def find_transaction_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{TRANSACTIONS}.parquet" in line
    ]


def test_fact_build_scans_transactions_four_times_without_python_udfs(
    spark, sample_dir
):
    plan = get_final_plan(
        count_line_totals(Sources.from_folder(spark, sample_dir), REPORTING_CLOCK)
    )
    plan += get_final_plan(transaction_profit(spark, sample_dir))
    scans = find_transaction_scans(plan)
    assert len(scans) == 4
    assert sum("clientdetails" in scan for scan in scans) == 1
    assert not re.search("Python|Cartesian|NestedLoop|FullOuter", plan)


def test_rule_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    [scan] = find_transaction_scans(get_final_plan(cost_bill_share(spark, sample_dir)))
    pushed_filters, read_schema = re.search(
        "PushedFilters: (.*) ReadSchema: (.*)", scan
    ).groups()
    assert "In(transactionstatus" in pushed_filters and "In(txntype" in pushed_filters
    assert read_schema.count(":") == 7


def test_hot_keys_use_skew_joins_without_row_explosion(spark, tmp_path):
    def make_top_up(txn_id):
        owner_id = txn_id % 2000 if txn_id % 2 else 0
        return transaction(
            str(txn_id),
            txndetailsid=str(txn_id) if owner_id else "hot",
            walletdetailsid=str(owner_id),
            clientdetails=f'{{"clientId": {owner_id}}}',
            service_fees="1",
        )

    owner_ids = [str(i) for i in range(2000)]
    validity_range = (datetime(2000, 1, 1), datetime(2099, 1, 1))
    sources = make_sources(
        spark,
        tmp_path,
        [make_top_up(txn_id) for txn_id in range(40_000)],
        wallets_dimension=make_rows(
            "wallets_dimension",
            *((key, key, key, None, None, True) for key in owner_ids),
        ),
        clients_dimension=make_rows(
            "clients_dimension", *((key, key, None, None, True) for key in owner_ids)
        ),
        employees_dimension=make_rows(
            "employees_dimension",
            *((key, key, key, *validity_range, True) for key in owner_ids),
        ),
    )
    with configured(spark, LOW_THRESHOLDS):
        fact_df = build_fact(sources, batch=sources.transactions.repartition(8))
        counts_df = fact_df.groupBy(
            expr("wallet_key = '0' AS hot"), "total_profit"
        ).count()
        skew_joins = [
            line
            for line in get_final_plan(counts_df).splitlines()
            if "Join(skew=true)" in line
        ]
        assert set(map(tuple, counts_df.collect())) == {
            (True, 20_000**2, 20_000),
            (False, 1, 20_000),
        }
    for key in ("clientid", "walletid", "walletnumber", "txndetailsid"):
        assert any(f"_right_{key}" in join for join in skew_joins), key


def test_join_with_totals_distributes_hot_details_id_across_partitions(spark, tmp_path):
    shared_fields = {"txndetailsid": "hot", "transactiondomain": OFF_US}
    sources = make_sources(
        spark,
        tmp_path,
        [transaction(str(n), service_fees=str(n), **shared_fields) for n in range(80)],
    )
    with configured(spark, LOW_THRESHOLDS):
        joined_df = join_with_totals(
            resolve_keys(sources.transactions, sources),
            materialize_book_totals(sources, REPORTING_CLOCK),
        )
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(expr("count(cost, revenue)"))
            .collect()
        )
    assert sum(row_count for _, row_count in partition_counts) == 80**3
    assert max(row_count for _, row_count in partition_counts) < 80**3 / 5


@pytest.mark.parametrize("limit", [sizes.SMALL_FILE_BYTES, 100])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, sample_dir, monkeypatch, limit
):
    monkeypatch.setattr(sizes, "SMALL_FILE_BYTES", limit)
    dates_df = Sources.from_folder(spark, sample_dir)["date_dimension"]
    with configured(spark, LOW_THRESHOLDS):
        plan = get_final_plan(
            spark.range(9)
            .toDF("date_id")
            .join(joins.broadcast_if_small(dates_df), "date_id", "left")
        )
    assert ("BroadcastHashJoin" in plan) == (limit > 100)


def test_null_join_keys_are_salted_across_partitions(spark):
    df = spark.range(3200).selectExpr(
        "string(id) AS id", "IF(id = 0, '0', NULL) AS key"
    )
    with configured(spark, {**LOW_THRESHOLDS, "spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.salted_lookup_join(
            df, spark.range(5).selectExpr("string(id) AS key"), "key", salt="id"
        )
        partition_counts = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_counts) < 200
