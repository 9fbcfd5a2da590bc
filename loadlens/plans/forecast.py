"""Jobs that look ahead or compare periods: load forecasts and drift of usage groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import drift
from loadlens.operators import forecast as FC
from loadlens.operators import profiles as P
from loadlens.operators import segments as S
from loadlens.plans.profiles import readings, write_day_profiles
from loadlens.sources.store import TableStore


def forecast_load_job(spark: SparkSession, tables_dir: str, cut: dt.date = dt.date(2018, 8, 22),
                      days: int = 7) -> DataFrame:
    """Load curves of every household for the week from ``cut`` on.

    Only readings before the cut are read.
    """
    past = readings(spark, tables_dir).where(F.col("report_time") < F.lit(cut).cast("timestamp_ntz"))
    return FC.forecast_load(P.load_profiles(past), cut, days)


def load_shape_drift_job(spark: SparkSession, tables_dir: str, cut: dt.date = dt.date(2018, 8, 15),
                         k: int = S.K, n_init: int = S.N_INIT) -> DataFrame:
    """Share of each household's weekdays whose usage group changed at the cut date.

    The days before the cut and those from it on are segmented apart.  Writes
    ``centroids_before``, ``user_groups_before`` and the same two tables for ``after``.
    """
    store = TableStore(spark)
    days, _ = write_day_profiles(spark, readings(spark, tables_dir), store)
    centres, groups = [], []
    for period, inside in (("before", F.col("date") < F.lit(cut)), ("after", F.col("date") >= F.lit(cut))):
        part = days.where(inside)
        if part.isEmpty():  # no weekday can be compared
            return spark.createDataFrame([], drift.DRIFT)
        store.write(f"centroids_{period}", S.kmeans_fit(part, k=k, n_init=n_init))
        centres.append(store.read(f"centroids_{period}"))
        store.write(f"user_groups_{period}", S.segment_days(part, centres[-1]))
        groups.append(store.read(f"user_groups_{period}"))
    return drift.group_drift(*groups, drift.pair_groups(*centres))
