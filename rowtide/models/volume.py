"""Forecast hourly load per channel for job and topic capacity planning."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import HOUR_MS, epoch_ms
from rowtide.operators.load import (
    seasonal_window,
    with_calendar_columns,
    fill_missing_hours,
)

HOURS_PER_WEEK = 168

# Counts are clipped to within this many Poisson standard deviations of the seasonal median.
_MAX_DEVIATIONS = 4


def forecast_volume(
    counts: DataFrame, start: datetime, horizon_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Forecast ``horizon_hours`` of load beginning at ``start``, which is on an hour boundary.

    Trains on the ``count_records_by_hour`` output before ``start``. A channel's load is modelled as
    its hour-of-day mean times a weekday factor. Spikes and outages are not seasonal, so counts are
    clipped before either component is estimated.
    """
    first_hour = epoch_ms(start) // HOUR_MS
    median = F.percentile("records", 0.5).over(seasonal_window())
    tolerance = _MAX_DEVIATIONS * F.sqrt(median + 1)
    history = fill_missing_hours(
        counts.filter(F.col("hour_no") < first_hour)
    ).withColumn(
        "load",
        F.greatest(median - tolerance, F.least(F.col("records"), median + tolerance)),
    )

    def average_load_by(period_column: str, num_periods: int) -> Column:
        return F.array(
            *(
                F.expr(f"avg(if({period_column} = {n}, load, NULL))")
                for n in range(num_periods)
            )
        )

    seasonality = history.groupBy("channel").agg(
        average_load_by("hour_of_day", 24).alias("by_hour"),
        average_load_by("weekday", 7).alias("by_weekday"),
        F.avg("load").alias("level"),
    )
    forecast_hours = F.explode(
        F.sequence(F.lit(first_hour), F.lit(first_hour + horizon_hours - 1))
    )
    return with_calendar_columns(
        seasonality.withColumn("hour_no", forecast_hours)
    ).selectExpr(
        "channel",
        "hour_start",
        """round(by_hour[hour_of_day] * coalesce(try_divide(by_weekday[weekday], level), 1), 6)
           AS forecast""",
    )


def compute_forecast_errors(
    forecast: DataFrame, counts: DataFrame, start: datetime, training_hours: int
) -> DataFrame:
    """Return one row with the sum of squared errors for the forecast and for a constant baseline.

    The baseline is each channel's record count before ``start`` divided by ``training_hours``.
    """
    history = counts.filter(F.col("hour_no") < epoch_ms(start) // HOUR_MS)
    baseline = history.groupBy("channel").agg(
        (F.sum("records") / training_hours).alias("baseline")
    )
    return (
        forecast.join(baseline, "channel")
        .join(with_calendar_columns(counts), ["channel", "hour_start"], "left")
        .fillna(0, ["records"])
        .selectExpr(
            "sum(records) AS records",
            "sum(pow(forecast - records, 2)) AS squared_error",
            "sum(pow(baseline - records, 2)) AS baseline_squared_error",
        )
    )
