"""Impute service fees that were due but not recorded, which the fact table counts as zero revenue.

For each type and domain, the fee is a function of the amount, with floors and caps. The model fits piecewise linear
curves through the medians of narrow amount bands; medians are robust to promotions and data entry errors.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, expr, lead, lit, row_number, struct

from marginbook.functions.money import size_band
from marginbook.functions.times import local_time
from marginbook.functions.transactions import CREATED, SETTLED
from marginbook.operators.joins import broadcast_if_small
from marginbook.operators.latest import latest
from marginbook.scratch import new_scratch_path
from marginbook.sources.catalog import Sources
from marginbook.storage.table import open_table

_BANDS_PER_LOG_UNIT = 3
_MIN_BAND_ROWS = 3

# Fallback order, from most to least specific. The last curve is constant at the median fee of the type.
_SCOPES = ("domain", "type", "flat")


def fit_fee_curves(train_df: DataFrame) -> DataFrame:
    """Fit the piecewise linear fee curves and return one row per segment.

    Each segment spans ``low`` to ``high`` and passes through (``amount``, ``fee``) with the given ``slope``.
    """
    scope_expr = "CASE 0 WHEN grouping(transactiondomain) THEN 'domain' WHEN grouping(band) THEN 'type' ELSE 'flat' END"
    group_cols = ["txntype", "band", "transactiondomain"]
    knots_df = (
        train_df.withColumn("band", expr(size_band("txn_amount", _BANDS_PER_LOG_UNIT)))
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            expr(scope_expr).alias("scope"),
            count("*").alias("examples"),
            expr("percentile_approx(double(txn_amount), 0.5, 1000) AS amount"),
            expr("percentile_approx(double(service_fees), 0.5, 1000) AS fee"),
        )
        .filter(f"examples >= {_MIN_BAND_ROWS} OR scope = 'flat'")
    )
    curve_window = Window.partitionBy("scope", "txntype", "transactiondomain").orderBy(
        "amount"
    )
    segments_df = knots_df.withColumns(
        {
            "first": row_number().over(curve_window) == 1,
            "next": lead(struct("amount", "fee")).over(curve_window),
        }
    )
    return segments_df.selectExpr(
        "scope",
        "txntype AS curve_type",
        "transactiondomain AS curve_domain",
        "IF(first, double('-inf'), amount) AS low",
        "ifnull(next.amount, double('inf')) AS high",
        "amount",
        "fee",
        "zeroifnull(try_divide(next.fee - fee, next.amount - amount)) AS slope",
    )


def with_fee_estimate(df: DataFrame, curves_df: DataFrame) -> DataFrame:
    """Add an ``estimate`` column from the most specific matching curve, or 0 for an unknown type.

    Curves are constant outside their fitted range.
    """
    input_cols = df.columns
    join_condition = """txntype = curve_type AND (scope != 'domain' OR transactiondomain <=> curve_domain)
                  AND txn_amount >= low AND txn_amount < high"""
    df = df.withColumn("estimate", lit(None).cast("double"))
    for scope in _SCOPES:
        df = df.join(
            broadcast_if_small(curves_df.filter(f"scope = '{scope}'")),
            expr(join_condition),
            "left",
        )
        df = df.selectExpr(
            *input_cols,
            "ifnull(estimate, fee + slope * greatest(txn_amount - amount, 0)) AS estimate",
        )
    return df.fillna({"estimate": 0.0})


def estimate_fees(
    transactions_df: DataFrame, model_path: str, holdout_from: date
) -> DataFrame:
    """Estimate the ``missing`` fees and, for evaluation, the known ``holdout`` fees from ``holdout_from`` onwards."""
    is_holdout = f"{CREATED} >= {local_time(holdout_from)}"
    role_expr = f"CASE WHEN service_fees IS NULL THEN 'missing' WHEN {is_holdout} THEN 'holdout' END"
    billable_df = latest(
        transactions_df,
        f"{role_expr} AS role",
        "service_fees",
        "txntype",
        "transactiondomain",
        "txn_amount",
        where=f"{SETTLED} AND hasservicefees AND {CREATED} IS NOT NULL",
    ).dropna(subset=["txntype", "txn_amount"])
    model_draft = open_table(transactions_df.sparkSession, model_path).overwrite(
        fit_fee_curves(billable_df.filter("role IS NULL"))
    )
    estimated_df = with_fee_estimate(
        billable_df.filter("role IS NOT NULL"), model_draft.publish().rows()
    )
    return estimated_df.select("id", "role", "service_fees", "estimate")


def service_fee_imputation(
    spark: SparkSession, source_dir: str, holdout_from: date = date(2024, 6, 1)
) -> DataFrame:
    """Return estimates for missing service fees and for the holdout set."""
    transactions_df = Sources.from_folder(spark, source_dir).transactions
    return estimate_fees(
        transactions_df, new_scratch_path(spark, "fee-curves"), holdout_from
    )
