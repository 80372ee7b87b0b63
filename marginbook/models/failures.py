"""Failure model: the probability, predicted at creation time, that a transaction fails and earns no revenue."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from marginbook.functions.money import size_band
from marginbook.functions.times import local_time
from marginbook.functions.transactions import CREATED, FAILED, SETTLED, client_detail
from marginbook.models.risk import train_risk_model, with_risk_score
from marginbook.operators.latest import latest
from marginbook.scratch import new_scratch_path
from marginbook.sources.catalog import Sources

# All features are categorical. They are hashed, so a category unseen in training simply has zero weight.
_FEATURES = {
    "type": "txntype",
    "domain": "transactiondomain",
    "channel": client_detail("channel"),
    "hour": f"hour({CREATED})",
    "size": size_band("txn_amount", 1),
}


def score_failure_risk(
    transactions_df: DataFrame, model_path: str, score_from: date
) -> DataFrame:
    """Train on settled or failed transactions created before ``score_from``, and score those created on or after it.

    Transactions with identical features and label are pre-aggregated into weighted rows, so the number of rows the
    optimizer iterates over does not grow with the data.
    """
    feature_exprs = [
        f"ifnull(string({expr}), '') AS {name}" for name, expr in _FEATURES.items()
    ]

    def build_labeled_features(date_filter: str) -> DataFrame:
        return latest(
            transactions_df,
            f"{FAILED} AS failed",
            *feature_exprs,
            where=f"({SETTLED} OR {FAILED}) AND {date_filter}",
        )

    train_filter = f"{CREATED} < {local_time(score_from)}"
    train_groups = build_labeled_features(train_filter).groupBy(
        *_FEATURES, F.expr("double(failed) AS label")
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 14
    )
    train_risk_model(
        train_groups.agg(count("*").alias("weight")), hasher, model_path, penalty=0.003
    )
    return with_risk_score(
        build_labeled_features(f"NOT {train_filter}"), model_path
    ).select("id", "failed", "risk")


def failure_risk_model(
    spark: SparkSession, source_dir: str, score_from: date = date(2024, 6, 1)
) -> DataFrame:
    """Return the predicted failure risk and the actual outcome of each recent transaction."""
    transactions_df = Sources.from_folder(spark, source_dir).transactions
    return score_failure_risk(
        transactions_df, new_scratch_path(spark, "failure-model"), score_from
    )
