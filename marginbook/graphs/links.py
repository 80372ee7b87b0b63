"""Connected components of transactions and wallets linked by shared identifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from marginbook.functions.money import total
from marginbook.operators.components import group_by_links
from marginbook.operators.joins import null_safe_join
from marginbook.scratch import materialize
from marginbook.sources.catalog import Sources


def transaction_groups(transactions: DataFrame) -> DataFrame:
    """Assign each transaction id to a connected component, linking ids that share a details id or reference."""
    links_expr = "explode(array(concat('d', txndetailsid), concat('r', transactionreference))) AS link"
    return group_by_links(
        transactions.selectExpr("id AS member", links_expr)
    ).withColumnRenamed("member", "id")


def identity_clusters(sources: Sources) -> DataFrame:
    """Assign each wallet to a cluster of wallets transitively linked by shared mobile numbers, across all versions.

    Employees are matched by mobile number, so a transaction within a cluster can resolve to the wrong employee.
    """
    wallets = sources["wallets_dimension"].filter("walletid IS NOT NULL")
    clusters = materialize(
        group_by_links(wallets.selectExpr("walletid AS member", "walletnumber AS link"))
    )

    # All wallets that share a number are in the same cluster, so any one of them works as the join key.
    numbers = (
        wallets.filter("walletnumber IS NOT NULL")
        .groupBy("walletnumber")
        .agg(F.min("walletid").alias("member"))
    )
    employees = (
        sources.current("employees_dimension")
        .groupBy(col("employee_mobile").alias("walletnumber"))
        .count()
    )
    cluster_counts = (
        numbers.join(employees, "walletnumber", "left")
        .join(clusters, "member")
        .groupBy("group_id")
        .agg(count("*").alias("numbers"), total("count", "bigint").alias("employees"))
    )
    return null_safe_join(clusters, cluster_counts, ["group_id"], "left").selectExpr(
        "member AS walletid",
        "group_id AS cluster_id",
        "group_size AS cluster_wallets",
        "zeroifnull(numbers) AS cluster_numbers",
        "zeroifnull(employees) AS cluster_employees",
    )


def linked_transaction_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group related retries, transfer legs and reversals so they can be audited or reloaded together."""
    return transaction_groups(Sources.from_folder(spark, source_dir).transactions)


def wallet_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster wallets by shared current or historical mobile numbers."""
    return identity_clusters(Sources.from_folder(spark, source_dir))
