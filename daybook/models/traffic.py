"""One-week hourly click forecast, modeled as weekday level * growth * hourly share."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.frames import create_local_df
from daybook.functions.times import utc_date, utc_hour, utc_midnight

_DAYS, _HOURS = 7, 24


def forecast_week(
    clicks: DataFrame, first_day: date, half_life_weeks: float = 4.0
) -> DataFrame:
    """Return actual and forecast distinct click counts for each of the 168 hours from `first_day`.

    The model trains on all earlier clicks, with a day's weight halving every `half_life_weeks`.
    Spark aggregates the clicks to one row per day, and the model is fitted on the driver. Levels
    and growth use medians so that a missing delivery doesn't skew them.
    """
    day_offset = F.datediff(utc_date(F.col("click_time")), F.lit(first_day))
    hourly = (
        clicks.filter(day_offset < _DAYS)
        .groupBy(day_offset, utc_hour(F.col("click_time")))
        .count()
    )
    daily = (
        hourly.toDF("day", "hour", "n")
        .groupBy("day")
        .pivot("hour", list(range(_HOURS)))
    )
    table = np.array(sorted(daily.sum("n").fillna(0).collect()), np.int64).reshape(
        -1, 1 + _HOURS
    )
    days = table[:, 0]
    counts = table[:, 1:]
    is_train = table[:, 0] < 0

    actual = np.zeros((_DAYS, _HOURS), np.int64)
    actual[days[~is_train]] = counts[~is_train]
    forecast = (
        _forecast_hourly_clicks(days[is_train], counts[is_train], half_life_weeks)
        if is_train.any()
        else 0.0 * actual
    )
    rows = zip(range(actual.size), actual.ravel().tolist(), forecast.ravel().tolist())
    schema = "id int, actual_clicks bigint, forecast_clicks double"
    forecast_df = create_local_df(clicks.sparkSession, rows, schema)
    hour_start = F.timestamp_seconds(
        F.unix_seconds(utc_midnight(F.lit(first_day))) + F.col("id") * 3600
    )
    return forecast_df.select(
        hour_start.alias("hour_start"), "actual_clicks", "forecast_clicks"
    )


def _forecast_hourly_clicks(
    days: np.ndarray, counts: np.ndarray, half_life_weeks: float
) -> np.ndarray:
    """Forecast clicks by weekday and hour for the week from day 0. `days` must be sorted ascending."""
    weights = 0.5 ** ((days[-1] - days) / (_DAYS * half_life_weeks))
    log_totals = np.log(counts.sum(axis=1))
    _, current_idx, prev_week_idx = np.intersect1d(
        days, days + _DAYS, return_indices=True
    )
    growth = _weighted_median(
        log_totals[current_idx] - log_totals[prev_week_idx],
        weights[current_idx],
        otherwise=0.0,
    )
    detrended = log_totals - growth * (days // _DAYS)
    global_level = _weighted_median(detrended, weights, otherwise=0.0)
    levels = [
        _weighted_median(detrended, weights * (days % _DAYS == day), global_level)
        for day in range(_DAYS)
    ]
    hourly_profile = weights @ counts
    return np.outer(np.exp(levels), hourly_profile / hourly_profile.sum())


def _weighted_median(
    values: np.ndarray, weights: np.ndarray, otherwise: float
) -> float:
    """Return the weighted median, including `otherwise` as a fallback with a tiny weight."""
    values = np.r_[values, otherwise]
    weights = np.r_[weights, 1e-6]
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")
