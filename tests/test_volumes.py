"""Test shuffle volume and result correctness when no table is small enough to broadcast."""

import pytest

from marginbook.jobs import batch_jobs
from marginbook.operators import joins
from marginbook.plain_sql import load_sql_statement
from marginbook.plans import fact as fact_plan
from tests.support import (
    LARGE_ROW_COUNT,
    assert_matches_sql,
    collect_multiset,
    make_sources,
    make_rows,
    measure_shuffle_bytes,
    transaction,
)

pytestmark = [pytest.mark.slow, pytest.mark.usefixtures("beyond_broadcast")]


def test_fact_build_does_not_shuffle_wide_rows(spark, many_sources):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: fact_plan.build_fact(many_sources).collect()
    )
    assert shuffle_bytes < 300 * LARGE_ROW_COUNT


@pytest.mark.parametrize("name", ["transaction_profit"])
def test_results_match_sql_without_broadcast(spark, awkward_dir, name):
    assert_matches_sql(
        batch_jobs()[name](spark, awkward_dir), load_sql_statement(name), awkward_dir
    )


def test_fact_matches_sql_with_skewed_and_unskewed_details_ids(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(fact_plan, "_ROWS_PER_BASKET", 2)
    assert_matches_sql(
        fact_plan.transaction_profit(spark, awkward_dir),
        load_sql_statement("transaction_profit"),
        awkward_dir,
    )


def test_duplicate_dimension_matches_are_summed_into_one_fact_row(spark, tmp_path):
    wallets = make_rows(
        "wallets_dimension", *[("key", "wallet", None, None, None, True)] * 2
    )
    rows = [transaction("one", service_fees="3", walletdetailsid="wallet")]
    fact_df = fact_plan.build_fact(
        make_sources(spark, tmp_path, rows, wallets_dimension=wallets)
    )
    assert collect_multiset(fact_df.select("wallet_key", "total_profit")) == {
        ("key", 6): 1
    }


def test_unmatched_rows_are_filtered_before_shuffle(spark):
    df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "nullif(md5(string(id)), md5('0')) AS key", "id"
    )
    keys_df = df.filter("id % 100 = 0").select("key")
    matched_rows = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: matched_rows.extend(joins.filter_by_keys(df, keys_df).collect()),
        )
        < 8 * LARGE_ROW_COUNT
    )
    assert sorted(row.id for row in matched_rows) == list(
        range(0, LARGE_ROW_COUNT, 100)
    )


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MAX_WORDS", 2)
    assert collect_multiset(
        joins.filter_by_keys(spark.range(999), spark.range(0, 999, 3))
    ) == collect_multiset(spark.range(0, 999, 3))
