"""Jobs over stored readings: load profiles and their intermediate tables.

Each job takes the session and the folder of stored tables and returns a
DataFrame.  ``load_profiles_job`` also writes the day_profiles table to the
versioned store and reports retention per cleaning stage, counted during the
write, so the readings are scanned once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import demand as D
from loadlens.operators import profiles as P
from loadlens.sources.store import TableStore
from loadlens.sources.tables import read_table

log = logging.getLogger(__name__)


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meter_readings")


def write_day_profiles(spark: SparkSession, raw: DataFrame, store: TableStore | None = None,
                       name: str = "day_profiles", **params) -> tuple[DataFrame, DataFrame]:
    """Write clean day profiles and return ``(day_profiles, retention)``.

    The write itself counts the observed days, so the readings are scanned
    and shuffled once and nothing is cached.
    """
    store = store or TableStore(spark)
    slot_minutes = params.get("slot_minutes", P.SLOT_MINUTES)
    seen = Observation()
    days = P.observed_days(raw, **params).observe(seen, *P.stage_counts())
    store.write(name, P.profiles_from_days(P.fill_gaps(days), slot_minutes))
    retention = P.retention_table(spark.createDataFrame([seen.get]))
    for r in retention.collect():
        log.info("retention %s: %d of %d days kept (%s)", r["stage"], r["days_kept"],
                 r["days_in"], r["share"])
    return store.read(name), retention


def load_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean 96-slot load curves per household-day, written as day_profiles."""
    profiles, _ = write_day_profiles(spark, readings(spark, tables_dir))
    return profiles


def load_profiles_lazy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rows as :func:`load_profiles_job` as one lazy plan, nothing written."""
    return P.load_profiles(readings(spark, tables_dir))


def normalize_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings with a reason for each unusable one.

    Writes the usable readings to ``normalized_readings`` and the others, with
    their reason, to ``quarantined_readings``; the returned frame is every row.
    """
    store = TableStore(spark)
    typed = P.normalize_readings(readings(spark, tables_dir))
    store.write("normalized_readings", typed.where("reason is null").drop("reason"))
    store.write("quarantined_readings", typed.where("reason is not null"))
    return typed


def resample_slots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean watts per user, date and 15-minute slot."""
    return P.resample_slots(readings(spark, tables_dir))


def day_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered 96-slot curves of every observed user-day, before cleaning."""
    return P.day_pivot(readings(spark, tables_dir))


def gap_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired curves of the days that survive cleaning."""
    return P.gap_fill(readings(spark, tables_dir))


def daily_load_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak, base load and energy of each clean day."""
    return P.daily_load_stats(readings(spark, tables_dir))


def hourly_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 hourly mean watts per clean household-day."""
    return P.hourly_load(readings(spark, tables_dir))


def retention_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed household-days entering and leaving each cleaning stage."""
    return P.retention_funnel(readings(spark, tables_dir))


def load_factor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load factor and peak hour of each clean household-day."""
    return P.load_factor(P.load_profiles(readings(spark, tables_dir)))


def district_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand curve, peak and coincidence of every district and day."""
    return D.district_demand(P.load_profiles(readings(spark, tables_dir)),
                             read_table(spark, tables_dir, "ami_meters"))


def cooling_response_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response of every household's daily energy to the outdoor temperature."""
    return D.cooling_response(P.load_profiles(readings(spark, tables_dir)),
                              read_table(spark, tables_dir, "ami_meters"),
                              read_table(spark, tables_dir, "weather_obs"))
