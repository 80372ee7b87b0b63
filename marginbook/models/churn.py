"""Churn model: the probability that a wallet active in one month has no settled transactions in the next."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from marginbook.functions.transactions import (
    CREATED,
    CREATED_MONTH,
    PAYROLL_DEPOSIT,
    SETTLED,
)
from marginbook.models.risk import train_risk_model, with_risk_score
from marginbook.operators.latest import latest
from marginbook.scratch import materialize, new_scratch_path
from marginbook.sources.catalog import Sources

# Wallet features available at month end.
_FEATURES = {
    "volume": "ln(transactions)",
    "spread": "ln(active_days)",
    "silence": "ln(1 + idle_days)",
    "long_silence": "idle_days / 30",
    "past_volume": "ln(1 + zeroifnull(recent_transactions))",
    "past_presence": "double(recent_months)",
    "salaried": "double(payroll)",
}


def build_monthly_wallet_features(transactions_df: DataFrame) -> DataFrame:
    """Return one row per wallet and active month, with month-end features and the ``churned`` label."""
    settled_df = latest(
        transactions_df,
        "walletdetailsid",
        CREATED,
        f"({PAYROLL_DEPOSIT}) IS TRUE AS payroll",
        where=f"{SETTLED} AND walletdetailsid IS NOT NULL AND {CREATED} IS NOT NULL",
    )
    monthly_df = settled_df.groupBy(
        "walletdetailsid", F.expr(f"{CREATED_MONTH} AS month")
    ).agg(
        count("*").alias("transactions"),
        F.expr(f"bit_count(bit_or(shiftleft(1L, day({CREATED})))) AS active_days"),
        F.expr(f"min(datediff(last_day({CREATED}), {CREATED})) AS idle_days"),
        bool_or("payroll").alias("payroll"),
    )
    wallet_window = Window.partitionBy("walletdetailsid").orderBy(
        F.expr("12 * year(month) + month(month)")
    )
    return monthly_df.withColumns(
        {
            "recent_transactions": F.sum("transactions").over(
                wallet_window.rangeBetween(-2, -1)
            ),
            "recent_months": count("*").over(wallet_window.rangeBetween(-2, -1)),
            "churned": count("*").over(wallet_window.rangeBetween(1, 1)) == 0,
        }
    ).selectExpr("*", *(f"{expr} AS {name}" for name, expr in _FEATURES.items()))


def score_churn_risk(
    transactions_df: DataFrame, model_path: str, month: date
) -> DataFrame:
    """Score the wallets active in ``month``, training on earlier months, whose labels are known by its end."""
    features_df = materialize(build_monthly_wallet_features(transactions_df))
    month_start = lit(month.replace(day=1))
    train_df = features_df.filter(col("month") < month_start).selectExpr(
        *_FEATURES, "double(churned) AS label", "1D AS weight"
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    train_risk_model(train_df, assembler, model_path, penalty=0.01)
    scored_df = with_risk_score(
        features_df.filter(col("month") == month_start), model_path
    )
    return scored_df.select("walletdetailsid", "transactions", "churned", "risk")


def wallet_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the predicted churn risk of each wallet active in May 2024, and whether it churned in June."""
    transactions_df = Sources.from_folder(spark, source_dir).transactions
    scored_df = score_churn_risk(
        transactions_df, new_scratch_path(spark, "churn-model"), date(2024, 5, 1)
    )
    return scored_df.withColumnRenamed("transactions", "may_transactions")
