"""Estimated load curves of newly enrolled households, whose meters have no history yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import context as C
from loadlens.operators import curves as V
from loadlens.operators import experiments as Q
from loadlens.plans.context import households
from loadlens.plans.segments import profiles
from loadlens.plans.training import HOUSEHOLD_FEATURES, weather_vectors
from loadlens.sources.store import TableStore
from loadlens.sources.tables import read_table

MODEL = "new_household_curves"
HOURS = 24
INCOMES = len(C.TAX_YEARS) * len(C.TAX_ATTRIBUTES)


def _unknown(n: int) -> F.Column:
    return F.array_repeat(F.lit(None).cast("double"), n)


def known_features(spark: SparkSession, tables_dir: str, homes: DataFrame, dwellings: list[str]) -> DataFrame:
    """``user_id``, the household and income features, and the weather ``place`` of each home."""
    weather, tax = read_table(spark, tables_dir, "weather_obs"), read_table(spark, tables_dir, "tax_statistics")
    dwelling = F.lower(F.trim("dwelling_type"))
    answers = F.array(*[F.col(c).cast("double") for c in HOUSEHOLD_FEATURES],
                      *[(dwelling == d).cast("double") for d in dwellings])
    income = C.tax_join(homes, C.tax_ingest(tax)).select("user_id", "tax_vec")
    places = C.weather_fallback_join(homes, weather).select("user_id", "place")
    return (homes.select("user_id", answers.alias("answers")).join(income, "user_id", "left")
            .join(places, "user_id", "left")
            .select("user_id", "place", F.concat("answers", F.coalesce("tax_vec", _unknown(INCOMES))).alias("known")))


def with_weather(spark: SparkSession, tables_dir: str, days: DataFrame) -> DataFrame:
    """``days`` (date, place, known) with all features as ``x``; a day without 24 reports has unknown weather."""
    weather = weather_vectors(read_table(spark, tables_dir, "weather_obs"), None).where(
        F.size("weather_vec") == HOURS).select("place", "date", "weather_vec")
    return days.join(weather, ["place", "date"], "left").withColumn(
        "x", F.concat("known", F.coalesce("weather_vec", _unknown(HOURS)))).drop("weather_vec", "known", "place")


def train_curve_model(spark: SparkSession, tables_dir: str) -> int:
    """Fit curves on all clean days of the households that aren't new; returns the stored model's version."""
    new = read_table(spark, tables_dir, "household_survey").select("user_id")
    old = households(spark, tables_dir).join(new, "user_id", "left_anti")
    rest = [c for c in old.columns if c != "user_id"]
    old = old.groupBy("user_id").agg(F.min(F.struct(*rest)).alias("h")).select("user_id", "h.*")  # one of its addresses
    dwellings = sorted(r[0] for r in old.select(F.lower(F.trim("dwelling_type"))).distinct().collect() if r[0])
    homes = known_features(spark, tables_dir, old, dwellings)
    days = profiles(spark, tables_dir).select("user_id", "date", "load").join(homes, "user_id")
    names = [*HOUSEHOLD_FEATURES, *[f"dwelling {d}" for d in dwellings], *[f"income {i}" for i in range(INCOMES)],
             *[f"temperature {h}" for h in range(HOURS)]]
    return Q.save_state(TableStore(spark), MODEL, V.fit_curves(with_weather(spark, tables_dir, days), names))


def estimate_curves(spark: SparkSession, tables_dir: str, survey: DataFrame, start: dt.date,
                    end: dt.date) -> DataFrame:
    """Curves that the newest stored model gives surveyed households for every date from ``start`` to ``end``."""
    model, _ = Q.load_state(TableStore(spark), MODEL)
    dwellings = [r[0].split(" ", 1)[1] for r in model.where("feature like 'dwelling %'").orderBy("i").select(
        "feature").collect()]
    homes = known_features(spark, tables_dir, survey.dropDuplicates(["user_id"]), dwellings)
    dates = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    out = with_weather(spark, tables_dir, homes.select("*", dates))
    return out.select("user_id", "date", V.estimated_load("x", model).alias("load")).withColumn(
        "total_load", F.aggregate("load", F.lit(0.0), lambda s, w: s + w) / 4)


def estimate_new_households_job(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2018, 8, 1),
                                end: dt.date = dt.date(2018, 8, 28)) -> DataFrame:
    """Daily load curves of the households in the intake survey, from their answers, district income and weather."""
    train_curve_model(spark, tables_dir)
    return estimate_curves(spark, tables_dir, read_table(spark, tables_dir, "household_survey"), start, end)
