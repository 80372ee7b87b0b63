"""Shared helpers for the risk models: train and save a logistic regression, and score with the saved model."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from marginbook.operators.unions import union_by_name
from marginbook.scratch import materialize


def train_risk_model(
    train_df: DataFrame, featurizer: Transformer, model_path: str, penalty: float
) -> None:
    """Fit a weighted logistic regression on ``label`` and save it to ``model_path``, which must not exist yet.

    A pseudo-observation of weight 0.5 per class acts as a prior, so training works even if the data lacks one class.
    """
    prior_df = train_df.sparkSession.sql(
        "VALUES (0D, 0.5D), (1D, 0.5D) AS prior (label, weight)"
    )
    augmented_df = materialize(
        union_by_name(train_df, prior_df).fillna(0).hint("rebalance")
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=30, tol=1e-4
    )
    PipelineModel(
        [featurizer, regression.fit(featurizer.transform(augmented_df))]
    ).save(model_path)


def with_risk_score(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``risk`` column with the positive-class probability from the model saved at ``model_path``."""
    scored_df = PipelineModel.load(model_path).transform(df)
    return scored_df.select(
        *df.columns, get(vector_to_array("probability"), 1).alias("risk")
    )
