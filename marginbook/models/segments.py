"""Segment wallets by usage pattern to inform pricing."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, row_number

from marginbook.functions.money import total
from marginbook.functions.transactions import SETTLED
from marginbook.operators.joins import null_safe_join
from marginbook.operators.latest import latest
from marginbook.operators.ordered import with_running_sums
from marginbook.scratch import materialize, new_scratch_path
from marginbook.sources.catalog import Sources
from marginbook.storage.table import open_table

SEGMENTS = 5
MIN_TRANSACTIONS = 5


def compute_type_shares(transactions: DataFrame) -> DataFrame:
    """Compute each transaction type's ``share`` per wallet with at least ``MIN_TRANSACTIONS`` settled transactions."""
    valid_condition = (
        f"{SETTLED} AND walletdetailsid IS NOT NULL AND txntype IS NOT NULL"
    )
    return (
        latest(
            transactions,
            "walletdetailsid",
            "txntype",
            "service_fees",
            where=valid_condition,
        )
        .groupBy("walletdetailsid", "txntype")
        .agg(count("*").alias("uses"), total("service_fees").alias("service_fees"))
        .withColumn(
            "transactions", F.sum("uses").over(Window.partitionBy("walletdetailsid"))
        )
        .filter(f"transactions >= {MIN_TRANSACTIONS}")
        .withColumn("share", expr("uses / transactions"))
    )


def assign_segments(type_shares: DataFrame) -> DataFrame:
    """Cluster wallets with k-means, using one feature per transaction type.

    If there are at most ``SEGMENTS`` distinct feature vectors, each gets its own segment.
    """
    feature_indices = with_running_sums(
        type_shares.select("txntype").distinct(), [], ["txntype"], {"axis": "1"}
    )
    wallets = materialize(
        null_safe_join(type_shares, feature_indices, ["txntype"])
        .groupBy("walletdetailsid", "transactions", "axis_total")
        .agg(
            total("service_fees").alias("service_fees"),
            expr("map_from_entries(collect_list(struct(axis, share))) AS shares"),
        )
    )
    features_expr = "transform(sequence(1, axis_total), axis -> zeroifnull(shares[axis])) AS features"
    wallets = wallets.selectExpr(
        "walletdetailsid", "transactions", "service_fees", features_expr
    )
    distinct_features = wallets.select("features").distinct()
    if distinct_features.limit(SEGMENTS + 1).count() <= SEGMENTS:
        segment_lookup = distinct_features.withColumn(
            "segment", row_number().over(Window.orderBy("features")) - 1
        )
        return wallets.join(broadcast(segment_lookup), "features").drop("features")
    model = KMeans(
        k=SEGMENTS, predictionCol="segment", maxIter=20, tol=1e-3, seed=1
    ).fit(wallets)
    return model.transform(wallets).drop("features")


def compute_segment_profiles(type_shares: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute each segment's number of ``wallets`` and their mean ``share`` per transaction type."""
    sizes = segments.groupBy("segment").agg(count("*").alias("wallets"))
    share_sums = (
        type_shares.join(segments, "walletdetailsid")
        .groupBy("segment", "txntype")
        .agg(F.sum("share").alias("shares"))
    )
    return share_sums.join(sizes, "segment").selectExpr(
        "segment", "wallets", "txntype", "shares / wallets AS share"
    )


def segment_wallets(transactions: DataFrame, profile_table: str) -> DataFrame:
    """Assign wallets to segments and publish the segment profiles to ``profile_table``."""
    type_shares = materialize(compute_type_shares(transactions))
    segments = materialize(assign_segments(type_shares))
    open_table(transactions.sparkSession, profile_table).overwrite(
        compute_segment_profiles(type_shares, segments)
    ).publish()
    return segments


def wallet_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group wallets into up to five segments by transaction type distribution."""
    return segment_wallets(
        Sources.from_folder(spark, source_dir).transactions,
        new_scratch_path(spark, "segment-mixes"),
    )
