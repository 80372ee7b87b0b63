"""Approximate active wallets, amount quantiles and heavy hitters. Each task shuffles one small sketch per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from marginbook.functions.times import truncate_to_month
from marginbook.functions.transactions import CLIENT_ID, CREATED, CREATED_MONTH, SETTLED
from marginbook.operators.latest import latest
from marginbook.scratch import new_scratch_path
from marginbook.sources.catalog import Sources
from marginbook.storage.table import open_table

# 2^14 HyperLogLog buckets give a standard error below 1%.
_HLL_BITS = 14

PERCENTS = (25, 50, 75, 90, 99)
# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000

# This many counters keep the count error below 0.1% of the group size, well within the margin around the threshold.
_COUNTERS = 4096
HEAVY_HITTER_SHARE = 0.015


def daily_wallet_sketches(transactions: DataFrame) -> DataFrame:
    """Count settled rows and build a HyperLogLog sketch of their wallets, per creation day and type."""
    sketch = hll_sketch_agg(xxhash64("walletdetailsid"), _HLL_BITS)
    return (
        transactions.filter(
            f"{SETTLED} AND walletdetailsid IS NOT NULL AND {CREATED} IS NOT NULL"
        )
        .groupBy(expr(f"date({CREATED}) AS day"), "txntype")
        .agg(count("*").alias("source_rows"), sketch.alias("sketch"))
    )


def active_wallets(sketches: DataFrame) -> DataFrame:
    """Estimate active wallets per type by day, by month and overall. Sketches of later deliveries can be appended."""
    periods_expr = f"stack(3, 'day', day, 'month', {truncate_to_month('day')}, 'all', NULL) AS (grain, period_start)"
    wallet_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.selectExpr(periods_expr, "txntype", "source_rows", "sketch")
        .groupBy("grain", "period_start", "txntype")
        .agg(F.sum("source_rows").alias("source_rows"), wallet_count.alias("wallets"))
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate quantiles of settled amounts per type and creation month."""
    predicate = f"{SETTLED} AND txn_amount IS NOT NULL"
    amounts = latest(
        transactions,
        "txntype",
        f"{CREATED_MONTH} AS month",
        "txn_amount",
        where=predicate,
    )
    quantiles = percentile_approx(
        "txn_amount", [percent / 100 for percent in PERCENTS], _QUANTILE_ACCURACY
    )
    return (
        amounts.groupBy("txntype", "month")
        .agg(
            count("*").alias("transactions"),
            map_from_arrays(lit(list(PERCENTS)), quantiles).alias("quantiles"),
        )
        .selectExpr("*", "explode(quantiles) AS (percent, amount)")
        .select("txntype", "month", "percent", "transactions", "amount")
    )


def find_heavy_hitters(transactions: DataFrame) -> DataFrame:
    """Find wallets and clients with an estimated ``HEAVY_HITTER_SHARE`` or more of a type's rows with non-null keys."""
    keys_expr = (
        f"stack(2, 'wallet', walletdetailsid, 'client', {CLIENT_ID}) AS (key_kind, key)"
    )
    top_k_expr = f"approx_top_k(key, {int(1 / HEAVY_HITTER_SHARE) + 10}, {_COUNTERS}) AS frequent"
    return (
        transactions.selectExpr(keys_expr, "txntype")
        .filter("key IS NOT NULL")
        .groupBy("key_kind", "txntype")
        .agg(count("*").alias("group_rows"), expr(top_k_expr))
        .selectExpr("*", "inline(frequent) AS (key_value, estimated_rows)")
        .filter(f"estimated_rows >= {HEAVY_HITTER_SHARE} * group_rows")
        .select("key_kind", "txntype", "key_value", "group_rows", "estimated_rows")
    )


def approx_active_wallets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a sketch of the active wallets per day and type, and estimate all periods from the stored sketches."""
    sketches = daily_wallet_sketches(
        Sources.from_folder(spark, source_dir).transactions
    )
    return active_wallets(
        open_table(spark, new_scratch_path(spark, "wallet-sketches"))
        .append(sketches)
        .publish()
        .rows()
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quantiles of transaction amounts, as input for fee tiers."""
    return amount_quantiles(Sources.from_folder(spark, source_dir).transactions)


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report heavy-hitter wallets and clients per type, which indicate concentration risk and key skew in the load."""
    return find_heavy_hitters(Sources.from_folder(spark, source_dir).transactions)
