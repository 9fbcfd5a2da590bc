"""Jobs for segmentation: fitting groups, labelling days and weekdays.

The registered jobs that score against given centres use the planted shapes
of :func:`loadlens.operators.segments.ideal_shapes`; the fitting jobs run
k-means on the clean day curves of the stored readings.  The run time of a
job is the latest arrival time in the readings it read, so results are
repeatable.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import profiles as P
from loadlens.operators import segments as S
from loadlens.plans.profiles import readings, write_day_profiles
from loadlens.sources.store import TableStore, path_exists

log = logging.getLogger(__name__)


def as_of(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """Latest arrival time of the stored readings (one column scanned)."""
    return readings(spark, tables_dir).agg(F.max("ingested_at")).first()[0]


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.load_profiles(readings(spark, tables_dir))


def kmeans_fit_job(spark: SparkSession, tables_dir: str, k: int = S.K,
                   n_init: int = S.N_INIT) -> DataFrame:
    """k-means centres of all clean day curves, with member days and cost.

    The fitted centres are written once per input and parameter set, and
    the centre reports below read them instead of refitting.
    """
    from loadlens.plans.training import fitted_groups
    centres, _ = fitted_groups(spark, tables_dir, k, n_init)
    return centres


def centroid_table_job(spark: SparkSession, tables_dir: str, k: int = S.K) -> DataFrame:
    """Fitted centres as (group, slot, hour, watts) rows stamped with the run time."""
    return S.centroid_table(kmeans_fit_job(spark, tables_dir, k), as_of(spark, tables_dir))


def centroid_stats_job(spark: SparkSession, tables_dir: str, k: int = S.K) -> DataFrame:
    """Summary statistics across the 96 slots of each fitted centre."""
    return S.centroid_stats(kmeans_fit_job(spark, tables_dir, k))


def label_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean day with the nearest planted shape."""
    return S.label_days(profiles(spark, tables_dir), S.ideal_shapes(spark),
                        as_of(spark, tables_dir))


def weekday_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean curve and mean peak, base and energy per household and ISO weekday."""
    return S.weekday_profile(profiles(spark, tables_dir))


def assign_weekday_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest planted shape of each household-weekday mean curve."""
    return S.assign_weekday_group(S.weekday_profile(profiles(spark, tables_dir)),
                                  S.ideal_shapes(spark))


def group_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household-weekdays per group under the planted shapes."""
    return S.group_members(assign_weekday_group_job(spark, tables_dir))


def group_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled days in each group under the planted shapes."""
    return S.group_share(S.assign(profiles(spark, tables_dir), S.collect_centroids(S.ideal_shapes(spark))))


def num_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of different groups among household-weekdays under the planted shapes."""
    return assign_weekday_group_job(spark, tables_dir).agg(F.count_distinct("group_id").alias("num_groups"))


def choose_k_job(spark: SparkSession, tables_dir: str, ks=range(2, 9),
                 n_init: int = S.N_INIT) -> DataFrame:
    """Cost and silhouette per candidate k, with the recommended k marked."""
    return S.choose_k(profiles(spark, tables_dir), ks=ks, n_init=n_init)


def segment_households(spark: SparkSession, tables_dir: str, k: int = S.K,
                       n_init: int = S.N_INIT, model_name: str | None = None,
                       store: TableStore | None = None) -> dict[str, DataFrame]:
    """Fit groups on clean days and give each household-weekday its group.

    Writes day_profiles, centroids, labelled_days, weekday_profiles and
    user_groups to the store, saves the centres as a clustering model under
    ``models/<model_name>`` and logs the member count of each group.
    """
    store = store or TableStore(spark)
    run_ts = as_of(spark, tables_dir)
    days, _ = write_day_profiles(spark, readings(spark, tables_dir), store)
    fitted = S.kmeans_fit(days, k=k, n_init=n_init)
    store.write("centroids", fitted.withColumn("run_ts", F.lit(run_ts).cast("timestamp_ntz")))
    centres = store.read("centroids")
    store.write(f"models/{model_name or f'kmeans_k{k}'}", centres.select("group_id", "load"))
    store.write("labelled_days", S.label_days(days, centres, run_ts))
    store.write("weekday_profiles", S.weekday_profile(days)
                .withColumn("run_ts", F.lit(run_ts).cast("timestamp_ntz")))
    weekday = store.read("weekday_profiles")
    store.write("user_groups", S.assign_weekday_group(weekday, centres)
                .select("user_id", "week_id", "group_id")
                .withColumn("run_ts", F.lit(run_ts).cast("timestamp_ntz")))
    groups = store.read("user_groups")
    members = S.group_members(groups)
    for r in members.orderBy("group_id").collect():
        log.info("group %s: %s household-weekdays", r["group_id"], r["members"])
    return {"centroids": centres, "day_profiles": days, "weekday_profiles": weekday,
            "user_groups": groups, "group_members": members,
            "labelled_days": store.read("labelled_days")}


def segment_households_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household-weekday groups from k-means over clean day curves."""
    return segment_households(spark, tables_dir)["user_groups"].select(
        "user_id", "week_id", "group_id")


def stored_centroids(spark: SparkSession, tables_dir: str, model_name: str = "kmeans_k3") -> DataFrame:
    """Centres of the newest stored clustering model of a name.

    The model catalog names the newest version and the path of its centres (a
    relative path lies below the tables folder).  When nothing is stored at
    that path, the planted shapes stand in, so that scoring still runs.
    """
    from loadlens.operators.experiments import latest_model
    from loadlens.sources.tables import read_table
    newest = (latest_model(read_table(spark, tables_dir, "model_catalog"))
              .where(F.col("name") == model_name).first())
    if newest is not None and newest["path"]:
        path = newest["path"]
        if "://" not in path and not path.startswith("/"):
            path = f"{tables_dir.rstrip('/')}/{path}"
        if path_exists(spark, path):
            return spark.read.parquet(path).select("group_id", "load")
    log.info("no stored centres for %s; using the planted shapes", model_name)
    return S.ideal_shapes(spark)


def refresh_groups_job(spark: SparkSession, tables_dir: str, model_name: str = "kmeans_k3",
                       models: TableStore | None = None) -> DataFrame:
    """Household-weekday groups from current readings with stored centres, no refit.

    The centres are those that the model catalog names or, with ``models``,
    the newest that :func:`segment_households` saved there under ``model_name``.
    Only households of the household table are scored.  Writes households,
    day_profiles, weekday_profiles and user_groups to the store.
    """
    from loadlens.plans.context import households as household_table
    store = TableStore(spark)
    centres = (models.read(f"models/{model_name}") if models
               else stored_centroids(spark, tables_dir, model_name))
    store.write("households", household_table(spark, tables_dir))
    homes = store.read("households").select("user_id").distinct()
    stored = readings(spark, tables_dir)
    raw = stored.join(homes, "user_id", "left_semi")
    days, _ = write_day_profiles(spark, raw, store, tasks=P.day_tasks(stored))
    store.write("weekday_profiles", S.weekday_profile(days))
    weekday = store.read("weekday_profiles")
    store.write("user_groups", S.assign_weekday_group(weekday, centres)
                .select("user_id", "week_id", "group_id"))
    return store.read("user_groups")
