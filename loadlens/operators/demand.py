"""Demand of districts, and how household energy follows the weather."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.keys import DISTRICT_SUFFIX, WHITE_SPACE, trim_space, weather_city
from loadlens.operators.context import weather_fallback_join


def _cents(x: F.Column) -> F.Column:
    return F.round(x * 100)


def district_demand(profiles: DataFrame, meters: DataFrame) -> DataFrame:
    """Summed curve, peak and coincidence of each city, district and date.

    A meter counts once per distinct place it is registered in; empty and
    null names are groups of their own.  ``coincidence`` is the district's peak over
    the sum of its meters' own peaks, null where that is 0.  Sums run over whole
    hundredths, so they are exact in any order.
    """
    text = lambda c: F.nullif(c, F.lit(""))
    places = meters.select(
        "user_id", text(F.translate(trim_space("location_city"), "台", "臺")).alias("city"),
        text(F.btrim("location_area", F.lit(WHITE_SPACE + DISTRICT_SUFFIX))).alias("district")).distinct()
    sums = (profiles.join(places, "user_id").groupBy("city", "district", "date")
            .agg(F.count("*").alias("meters"), F.sum(_cents(F.col("max_load"))).alias("own"),
                 Summarizer.sum(array_to_vector(F.transform("load", _cents))).alias("v"))
            .withColumn("v", vector_to_array("v")))
    peak = F.array_max("v")
    return sums.select(
        "city", "district", "date", "meters", F.transform("v", lambda x: x / 100).alias("load"),
        (peak / 100).alias("peak_load"), (F.array_position("v", peak) - 1).cast("int").alias("peak_slot"),
        (F.aggregate("v", F.lit(0.0), lambda a, x: a + x) / 400).alias("total_load"),
        F.try_divide(peak, F.col("own")).alias("coincidence"))


def cooling_response(profiles: DataFrame, meters: DataFrame, weather: DataFrame) -> DataFrame:
    """Slope and correlation of each household's daily energy over the day's median temperature.

    A household takes its district's station, else all stations of its city.
    ``wh_per_degree`` and ``r`` are null with fewer than two different temperatures.
    """
    seen = weather.distinct().where(F.col("temperature").isNotNull() & ~F.isnan("temperature")).select(
        F.explode(F.array("area", weather_city("area"))).alias("place"),
        F.to_date("report_time").alias("date"), "temperature")
    daily = seen.groupBy("place", "date").agg(F.median("temperature").alias("t"))
    homes = weather_fallback_join(meters, weather).select("user_id", "place").distinct()
    rows = profiles.select("user_id", "date", "total_load").join(homes, "user_id").join(daily, ["place", "date"])
    together, spread = F.covar_pop("total_load", "t"), F.stddev_pop("t")
    return rows.groupBy("user_id", "place").agg(
        F.count("*").alias("days"),
        F.try_divide(together, F.var_pop("t")).alias("wh_per_degree"),
        F.try_divide(together, spread * F.stddev_pop("total_load")).alias("r"))
