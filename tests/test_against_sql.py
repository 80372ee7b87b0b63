"""Check that jobs expressible in plain SQL return exactly the same results as their reference queries."""

import pytest

from marginbook.jobs import batch_jobs
from marginbook.loads.fact_load import rebuild
from marginbook.plain_sql import load_sql_statement
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.sources.catalog import Sources
from tests.support import assert_matches_sql

pytestmark = pytest.mark.slow

JOBS = batch_jobs()

SHARED_STATEMENTS = {
    "fact_full_build": "transaction_profit",
    "stream_bank_revenue": "revenue_bank_payments",
}

# These jobs are validated against brute-force results or held-out data in their own packages' tests.
JOBS_WITHOUT_SQL = {
    "approx_active_wallets",
    "approx_amount_quantiles",
    "approx_heavy_keys",
    "failure_risk_model",
    "fee_revenue_forecast",
    "payroll_transfer_reach",
    "profit_anomaly_detection",
    "service_fee_imputation",
    "transfer_wallet_rank",
    "wallet_churn_model",
    "wallet_segments",
}


def check(spark, job_name, folder):
    assert_matches_sql(
        JOBS[job_name](spark, folder),
        load_sql_statement(SHARED_STATEMENTS.get(job_name, job_name)),
        folder,
    )


@pytest.mark.parametrize(
    "name",
    ["cost_book", "revenue_book", "transaction_dimension_keys", "fact_full_build"],
)
def test_matches_sql_on_realistic_tables(spark, data_dir, name):
    check(spark, name, str(data_dir / "sf0.01"))


@pytest.mark.parametrize(
    "name", ["fact_incremental_load", "fee_feed_typed_load", "source_preflight"]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


def test_batch_rebuild_from_filtered_sources_matches_full_build(
    spark, awkward_dir, at_any_size
):
    sources = Sources.from_folder(spark, awkward_dir)
    recent_filter = "loaddate >= '2024-06-30'"
    result_df = rebuild(
        sources, REPORTING_CLOCK, sources.transactions.filter(recent_filter)
    )
    key_filter = (
        f"txn_key IN (SELECT id FROM transactions_dimension WHERE {recent_filter})"
    )
    assert_matches_sql(
        result_df,
        f"FROM ({load_sql_statement('transaction_profit')}) WHERE {key_filter}",
        awkward_dir,
    )
