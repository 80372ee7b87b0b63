"""Read corpus tables and materialize intermediate results in the cluster's shared scratch folder."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marginbook.scratch import new_scratch_path
from marginbook.sources.catalog import resolve_table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(resolve_table_path(spark, folder, table))


def stored(df: DataFrame, parent_folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table that survives executor loss, and read it back.

    Unlike a checkpoint, the table supports column pruning and its size is known to the planner. Its upstream shuffle
    files are no longer needed, so Spark is configured to clean them up immediately. The table is written to a new
    folder under ``parent_folder``, or under the shared scratch folder by default.
    """
    spark = df.sparkSession
    folder = (
        f"{parent_folder}/{uuid4().hex}"
        if parent_folder
        else new_scratch_path(spark, "corpus")
    )
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)
