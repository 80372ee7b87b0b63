"""Forecast daily service-fee revenue using a linear trend with multiplicative weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from marginbook.functions.money import total
from marginbook.functions.transactions import CREATED, SETTLED, of_type, type_name
from marginbook.operators.latest import latest
from marginbook.scratch import materialize
from marginbook.sources.catalog import Sources

FORECAST_TYPES = ("BILL_PAYMENT", "TOP_UP")

# Half-life of the exponential decay applied to observation weights.
_HALF_LIFE_DAYS = 60
# Added to the variance of the day offsets to shrink the slope when it is fitted on only a few days.
_TREND_DAMPING = 50
# Missing days are zero-filled for this long after a day with data. The rest of a longer gap is treated as unobserved.
_MAX_INACTIVE_DAYS = 14
# Outlier days (e.g. data entry errors) are progressively down-weighted above this multiple of the type's p90 fees.
_PLAUSIBLE_MULTIPLE = 1.5


def _aggregate_daily_fees(
    transactions_df: DataFrame, start: date, days: int
) -> DataFrame:
    """Sum the ``actual`` fees per type and day up to the horizon. ``ahead`` is the offset in days from ``start``."""
    fees_df = latest(
        transactions_df,
        "txntype",
        f"datediff({CREATED}, DATE '{start}') AS ahead",
        "service_fees",
        where=f"{SETTLED} AND {of_type(*FORECAST_TYPES)}",
    ).filter(f"ahead < {days}")
    daily_df = materialize(
        fees_df.groupBy("txntype", "ahead").agg(total("service_fees").alias("fees"))
    )
    history_days_df = daily_df.filter("ahead < 0").selectExpr(
        f"explode(sequence(ahead, least(ahead + {_MAX_INACTIVE_DAYS}, -1)))"
    )
    date_spine_df = (
        transactions_df.sparkSession.range(days, numPartitions=1)
        .union(history_days_df)
        .select(
            col("id").cast("int").alias("ahead"),
            explode(lit([type_name(name) for name in FORECAST_TYPES])).alias("txntype"),
        )
    )
    filled_df = daily_df.unionByName(date_spine_df, allowMissingColumns=True)
    return filled_df.groupBy("txntype", "ahead").agg(total("fees").alias("actual"))


def forecast_fees(transactions_df: DataFrame, start: date, days: int) -> DataFrame:
    """Return ``forecast`` and ``actual`` fees for ``days`` days from ``start``, fitting only on earlier days.

    The fit is weighted least squares over one row per type and day, with zero weight on the forecast days. All
    historical rows are used; older days and high outliers are down-weighted.
    """

    def weighted_mean(expr: str, partition_by: str = "txntype") -> str:
        return f"try_divide(sum(weight * {expr}) OVER (PARTITION BY {partition_by}), sum(weight) OVER (PARTITION BY {partition_by}))"

    p90_expr = "percentile(IF(ahead < 0 AND fees != 0, abs(fees), NULL), 0.9) OVER (PARTITION BY txntype)"
    day_offset_expr = (
        "(ahead - max(IF(ahead < 0, ahead, NULL)) OVER (PARTITION BY txntype))"
    )
    slope_expr = f"{weighted_mean('distance * fees')} / ({weighted_mean('distance * distance')} + {_TREND_DAMPING})"
    weekday_keys = "txntype, pmod(ahead, 7)"
    seasonality_expr = f"ifnull(try_divide({weighted_mean('fees', weekday_keys)}, {weighted_mean('trend', weekday_keys)}), 1)"
    return (
        _aggregate_daily_fees(transactions_df, start, days)
        .selectExpr("*", "double(actual) AS fees")
        .selectExpr(
            "*",
            f"greatest(abs(fees) / ({_PLAUSIBLE_MULTIPLE} * {p90_expr}), 1) AS excess",
        )
        .selectExpr(
            "*",
            f"IF(ahead < 0, pow(2, {day_offset_expr} / {_HALF_LIFE_DAYS}) / (excess * excess), 0) AS weight",
        )
        .selectExpr("*", f"ahead - {weighted_mean('ahead')} AS distance")
        .selectExpr(
            "*",
            f"greatest({weighted_mean('fees')} + distance * {slope_expr}, 0) AS trend",
        )
        .selectExpr("*", f"greatest(trend * {seasonality_expr}, 0) AS forecast")
        .filter("ahead >= 0")
        .selectExpr("txntype", f"DATE '{start}' + ahead AS day", "actual", "forecast")
    )


def fee_revenue_forecast(
    spark: SparkSession,
    source_dir: str,
    start: date = date(2024, 6, 17),
    days: int = 14,
) -> DataFrame:
    """Return forecast and actual daily service-fee revenue for bill payments and top-ups (two weeks by default)."""
    return forecast_fees(
        Sources.from_folder(spark, source_dir).transactions, start, days
    )
