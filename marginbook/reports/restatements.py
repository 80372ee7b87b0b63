"""Restatements: changes made by a load to closed accounting months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, lit

from marginbook.functions.money import total
from marginbook.functions.times import local_time, truncate_to_month
from marginbook.loads.fact_load import NO_WATERMARK, LoadResult, load_fact
from marginbook.loads.replays import run_initial_load
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.reports.attributes import with_calendar
from marginbook.sources.catalog import Sources


def compute_restatements(load: LoadResult, sources: Sources) -> DataFrame:
    """Summarize the rows and profit a load removed and added in each creation month that ended before its watermark.

    Reads only the load's change set, not the full fact table.
    """
    removed_df = load.table.removed()
    added_df = load.table.added()
    changes_df = removed_df.withColumn("added", lit(False)).union(
        added_df.withColumn("added", lit(True))
    )
    return (
        with_calendar(changes_df, sources, how="inner")
        .filter(
            f"month < {truncate_to_month(local_time(load.watermark or NO_WATERMARK))}"
        )
        .groupBy("month")
        .agg(
            expr("count_if(NOT added) AS rows_removed"),
            count_if("added").alias("rows_added"),
            total("IF(added, NULL, total_profit)").alias("profit_removed"),
            total("IF(added, total_profit, NULL)").alias("profit_added"),
            total("IF(added, total_profit, -total_profit)").alias("profit_change"),
        )
    )


def fact_restated_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how an incremental load restates months that were closed at the initial load."""
    sources = Sources.from_folder(spark, source_dir)
    return compute_restatements(
        load_fact(sources, run_initial_load(sources).root, REPORTING_CLOCK), sources
    )
