"""Forecasts of household load curves from their past days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.keys import iso_weekday
from loadlens.operators.segments import SLOTS, weekday_profile


def forecast_load(history: DataFrame, start: dt.date, days: int = 7, same_weekday: float = 20.0) -> DataFrame:
    """Load curves of every household in ``history`` for ``days`` dates from ``start`` on.

    Each curve is a weighted mean of the household's past days, in which days
    of the same ISO weekday count ``same_weekday`` times.  A household without
    such a day thus gets the mean of its other days.
    """
    past = weekday_profile(history).groupBy("user_id").agg(  # seven rows at most
        F.collect_list(F.struct("week_id", "n_days", "load")).alias("past"))
    dates = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days - 1)))
    rows = past.select("user_id", "past", F.explode(dates).alias("date")).withColumn("week_id", iso_weekday("date"))
    weight = F.transform("past", lambda p: p["n_days"] * F.when(p["week_id"] == F.col("week_id"), same_weekday)
                         .otherwise(1.0))
    rows = rows.withColumn("weight", weight)

    def total(values: F.Column) -> F.Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def slot_mean(s: F.Column) -> F.Column:
        weighted = F.zip_with("past", "weight", lambda p, w: F.get(p["load"], s) * w)
        return F.round(total(weighted) / total(F.col("weight")), 2)

    rows = rows.withColumn("load", F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), slot_mean))
    return rows.select("user_id", "date", "load", (total(F.col("load")) / 4).alias("total_load"))
