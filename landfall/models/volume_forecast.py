"""Forecast the feed's hourly volume from its daily and weekly seasonality."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from landfall.functions.dates import MICROS_PER_HOUR
from landfall.functions.numbers import floor_div

WEEK_HOURS = 168

# Smoothing prior: shrinks each factor towards 1 as if this many files arrived at the average rate.
_PRIOR_FILES = 10


@dataclass(frozen=True)
class SeasonalModel:
    """Models records per hour as a mean ``level`` times hour-of-day and day-of-week factors.

    The factors are fitted on file counts, since a few huge files would dominate record counts.
    Day 0 is the weekday of the Unix epoch.
    """

    level: float = 0.0
    by_hour: tuple[float, ...] = (1.0,) * 24
    by_day: tuple[float, ...] = (1.0,) * 7

    @classmethod
    def fit(cls, feed: DataFrame, cutoff: datetime) -> SeasonalModel:
        """Fit on every hour from the first arrival up to ``cutoff``, which must be hour-aligned."""
        hour = _to_epoch_hour(col("landed_at"))
        bucket_stats = (
            feed.filter(col("landed_at") < cutoff)
            .groupBy(pmod(hour, lit(WEEK_HOURS)))
            .agg(count("*"), count_distinct("file_id"), F.min(hour))
            .collect()
        )
        if not bucket_stats:
            return cls()
        hours_of_week, record_counts, file_counts, first_hours = map(
            np.array, zip(*bucket_stats)
        )
        first_hour = first_hours.min()
        end_hour = int(cutoff.timestamp()) // 3600
        observed = np.bincount(hours_of_week, file_counts, WEEK_HOURS).reshape(7, 24)
        hours = np.bincount(
            np.arange(first_hour, end_hour) % WEEK_HOURS, minlength=WEEK_HOURS
        ).reshape(7, 24)
        expected = hours * observed.sum() / hours.sum()

        def fit_factors(axis: int) -> tuple[float, ...]:
            ratios = (observed.sum(axis) + _PRIOR_FILES) / (
                expected.sum(axis) + _PRIOR_FILES
            )
            return tuple(ratios.tolist())

        return cls(
            float(record_counts.sum() / hours.sum()),
            by_hour=fit_factors(0),
            by_day=fit_factors(1),
        )

    def predict(self, hour_start: Column) -> Column:
        """Return the expected record count for the hour beginning at ``hour_start``."""
        hour_of_week = pmod(_to_epoch_hour(hour_start), lit(WEEK_HOURS)).cast("int")
        hour_factor = get(lit(list(self.by_hour)), hour_of_week % 24)
        day_factor = get(
            lit(list(self.by_day)), floor_div(hour_of_week, 24).cast("int")
        )
        return self.level * hour_factor * day_factor


def forecast_hourly_volume(
    feed: DataFrame, start: datetime, hours: int = WEEK_HOURS
) -> DataFrame:
    """Return forecast and actual volumes for ``hours`` from ``start``, fitting only on earlier data."""
    model = SeasonalModel.fit(feed, start)
    landed_at = col("landed_at")
    actual_volumes = (
        feed.filter((landed_at >= start) & (landed_at < start + timedelta(hours=hours)))
        .groupBy(_to_epoch_hour(landed_at).alias("id"))
        .count()
    )
    first_hour = int(start.timestamp()) // 3600
    hour_start = timestamp_micros(col("id") * MICROS_PER_HOUR)
    return (
        feed.sparkSession.range(first_hour, first_hour + hours)
        .join(actual_volumes, "id", "left")
        .select(
            hour_start.alias("hour_start"),
            zeroifnull("count").alias("actual"),
            lit(model.level).alias("baseline"),
            model.predict(hour_start).alias("forecast"),
        )
    )


def _to_epoch_hour(timestamp: Column) -> Column:
    return floor_div(unix_micros(timestamp), MICROS_PER_HOUR)
