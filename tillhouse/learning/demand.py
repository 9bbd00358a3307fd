"""Daily demand forecasting in units per category."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.storage.scratch import materialize

BASELINE_DAYS = 28


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing parameters for the forecast's level and trend.

    A category's level is its median over the last ``level_days``. The trend has a weight of 0.5
    with ``trend_days`` of history, and the weight increases with longer history. Daily growth
    saturates smoothly at ``max_growth``.
    """

    level_days: int = 56
    trend_days: int = 28
    max_growth: float = 0.01

    def growth(self, slope: float, day_count: int) -> float:
        # The variance of a fitted slope decreases with the cube of the series length.
        shrunk_slope = slope * day_count**3 / (day_count**3 + self.trend_days**3)
        return round(self.max_growth * math.tanh(shrunk_slope / self.max_growth), 6)


def forecast_units(
    order_lines: DataFrame,
    cutoff: date,
    horizon_days: int,
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> DataFrame:
    """Forecast daily units per ``category`` from ``cutoff``, alongside actuals and a baseline.

    The forecast is the category's recent level times a trend and a weekday factor. Trend and
    seasonality are pooled across categories, since small ones are too noisy to fit separately.
    Medians make the forecast robust to bulk orders and missing loads. Rows on or after ``cutoff``
    are only reported as actuals and never used for fitting.
    """
    day = F.col("order_date")
    units = F.zeroifnull("units")
    daily_sales = materialize(
        order_lines.groupBy("category", day).agg(F.sum("quantity").alias("units")),
        "sold",
    )
    history = daily_sales.filter(day < cutoff)
    expected_total = _fit_trend_and_seasonality(history, cutoff, smoothing)

    start_date = cutoff - timedelta(smoothing.level_days)
    end_date = cutoff + timedelta(horizon_days - 1)
    date_range = F.sequence(F.lit(start_date), F.lit(end_date))
    date_spine = (
        history.select("category")
        .distinct()
        .withColumn("order_date", F.explode(date_range))
    )
    series = join_lookup(date_spine, daily_sales, ["category", "order_date"])
    recent_units = F.when(day >= cutoff - timedelta(BASELINE_DAYS), units).otherwise(0)
    since_first_sale = day >= history.agg(F.min("order_date")).scalar()
    levels = (
        series.filter((day < cutoff) & since_first_sale)
        .groupBy("category")
        .agg(
            (F.sum(recent_units) / BASELINE_DAYS).alias("baseline_units"),
            F.median(F.try_divide(units, expected_total(day))).alias("level"),
        )
    )
    return join_lookup(series.filter(day >= cutoff), levels, ["category"]).select(
        "category",
        day.alias("forecast_date"),
        units.alias("actual_units"),
        "baseline_units",
        F.round(F.zeroifnull("level") * expected_total(day), 4).alias("forecast_units"),
    )


def _fit_trend_and_seasonality(
    history: DataFrame, cutoff: date, smoothing: SmoothingConfig
) -> Callable[[Column], Column]:
    """Fit a function that predicts a day's total as exponential growth times the weekday median."""

    def days_since_cutoff(day: Column) -> Column:
        return F.datediff(day, F.lit(cutoff))

    day = F.col("order_date")
    totals = history.groupBy(day).agg(F.sum("units").alias("total"))
    slope, day_count = totals.agg(
        F.regr_slope(F.log("total"), days_since_cutoff(day)), F.count("*")
    ).first()
    growth = smoothing.growth(slope or 0.0, day_count)

    detrended = F.exp(F.log("total") - days_since_cutoff(day) * growth)
    medians = dict(totals.groupBy(F.weekday(day)).agg(F.median(detrended)).collect())
    default_factor = fmean(medians.values()) if medians else 1.0
    weekday_factors = F.lit(
        [medians.get(weekday, default_factor) for weekday in range(7)]
    )
    return lambda day: weekday_factors[F.weekday(day)] * F.exp(
        days_since_cutoff(day) * growth
    )
