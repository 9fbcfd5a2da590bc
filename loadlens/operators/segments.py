"""Segmentation: k-means over day curves and groups for household-weekdays.

k-means runs on cached vectors.  All seeded starts advance together, one
Spark job per Lloyd iteration (see :mod:`loadlens.operators.lloyd`), or as
concurrent MLlib fits; the start with the lowest within-group sum of
squares is kept.  The
chosen centres are then polished with exact Lloyd steps until they are a
fixed point: every day's nearest centre is its own and every centre is the
mean of its days.  Group ids are renumbered by ascending centre total, then
by slot values, so that ids do not depend on the initialisation.

Assigning curves to centres inlines the k centres as a literal (model-sized,
checked), so scoring is a narrow projection with no shuffle.
"""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.functions.keys import iso_weekday
from loadlens.functions.rounding import half_even_div, nearest_long
from loadlens.functions.vectors import centroid_literal, collect_centroids, nearest_centroid
from loadlens.operators.lloyd import group_stats, multi_start
from loadlens.operators.profiles import PROFILES_CTE as _PROFILES_CTE

# k-means defaults: groups, seeded starts from seed 0, iteration cap.
K = 3
N_INIT = 25
MAX_ITER = 1000
SEED = 0
SLOTS = 96
REL_TOL = 1e-6


def ideal_shapes(spark: SparkSession, k: int = 3, slots: int = SLOTS, base: float = 250.0,
                 peak: float = 900.0, width: int = 32) -> DataFrame:
    """Planted centre curves: ``base`` everywhere plus ``peak`` where ``slot div width == id``."""
    return spark.range(k).select(
        F.col("id").cast("int").alias("group_id"),
        F.expr(f"transform(sequence(0, {slots - 1}), s -> CAST({base} AS DOUBLE) + "
               f"CASE WHEN s div {width} = id THEN CAST({peak} AS DOUBLE) ELSE 0D END)")
        .alias("load"))


def assign(points: DataFrame, centres: list[tuple[int, list[float]]],
           load_col: str = "load") -> DataFrame:
    """Add ``group_id`` and ``d2`` (squared distance) of each row's nearest centre."""
    lit = centroid_literal(centres)
    return (points.withColumn("_nearest", nearest_centroid(F.col(load_col), lit))
            .withColumn("group_id", F.col("_nearest.id"))
            .withColumn("d2", F.col("_nearest.d2"))
            .drop("_nearest"))


def _renumber(centres: list[list[float]]) -> list[list[float]]:
    return sorted(centres, key=lambda c: (sum(c), tuple(c)))


def polish(points: DataFrame, centres: list[list[float]], max_steps: int = MAX_ITER,
           rel_tol: float = REL_TOL) -> tuple[list[list[float]], list]:
    """Lloyd steps from ``centres`` until each centre is the mean of its days.

    Each step is one pass (assignment, count, cost and vector sum per group).
    Returns the renumbered centres and their group stats as rows with
    ``group_id``, ``n_days`` and ``cost``.  Groups that lose all members are
    dropped.
    """
    centres = _renumber(centres)
    for _ in range(max_steps + 1):
        stats = group_stats(points, centres)
        means = {g: (v / n).tolist() for g, (n, _, v) in stats.items()}
        done = len(means) == len(centres) and all(
            all(abs(a - b) <= rel_tol * max(1.0, abs(b)) for a, b in zip(centres[g], means[g]))
            for g in means)
        if done:
            break
        centres = _renumber([means[g] for g in sorted(means)])
    else:
        raise RuntimeError(f"k-means has no fixed point after {max_steps} steps")
    rows = [{"group_id": g, "n_days": int(n), "cost": float(sse)}
            for g, (n, sse, _) in sorted(stats.items())]
    return centres, rows


def vectors(profiles: DataFrame, load_col: str = "load") -> DataFrame:
    return profiles.select(F.col(load_col).alias("load"),
                           array_to_vector(F.col(load_col)).alias("features"))


# Target size of one cached partition of curve vectors for the iterative fits.
PARTITION_BYTES = 64 * 1024 * 1024


def cached_vectors(profiles: DataFrame, load_col: str = "load", features: bool = True) -> DataFrame:
    """Curve vectors persisted for iterative fits, in partitions of about 64 MB.

    Only MLlib needs ``features``, which take as much memory as the curves themselves.

    Every k-means iteration launches one task per partition, so small inputs
    are coalesced (no shuffle) to the cluster's default parallelism, while
    large inputs keep one partition per 64 MB.
    """
    points = vectors(profiles, load_col)
    points = (points if features else points.select("load")).persist(StorageLevel.MEMORY_AND_DISK)
    rows = points.count()
    width = len(points.select("load").first()[0]) if rows else 1
    spark = profiles.sparkSession
    target = max(spark.sparkContext.defaultParallelism,
                 math.ceil(rows * width * 16 / PARTITION_BYTES))
    if points.rdd.getNumPartitions() > target:
        shrunk = points.coalesce(target).persist(StorageLevel.MEMORY_AND_DISK)
        shrunk.count()
        points.unpersist()
        return shrunk
    return points


def fit_starts(points: DataFrame, k: int, n_init: int = N_INIT, seed: int = SEED,
               max_iter: int = MAX_ITER, parallelism: int = 4, tol: float = 1e-6):
    """Fit ``n_init`` seeded MLlib k-means starts concurrently; best cost first."""
    def fit(s):
        model = KMeans(k=k, seed=seed + s, maxIter=max_iter, tol=tol,
                       featuresCol="features").fit(points)
        return model.summary.trainingCost, s, model

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, n_init))) as pool:
        results = list(pool.map(fit, range(n_init)))
    full = [r for r in results if len(r[2].clusterCenters()) == k]
    return sorted(full or results, key=lambda r: (r[0], r[1]))


def best_centres(points: DataFrame, ks: list[int], n_init: int, seed: int, max_iter: int,
                 parallelism: int, method: str) -> dict[int, list[list[float]]]:
    """Lowest-cost start per k: all starts batched per iteration, or one MLlib fit per start."""
    if method == "batched":
        best = multi_start(points.select("load"), ks, n_init, seed, max_iter)
        return {k: [list(map(float, c)) for c in v] for k, v in best.items()}
    out = {}
    for k in ks:
        fit = fit_starts(points, k, n_init, seed, max_iter, parallelism)[0]
        out[k] = [list(map(float, c)) for c in fit[2].clusterCenters()]
    return out


def kmeans_fit(profiles: DataFrame, k: int = K, n_init: int = N_INIT, seed: int = SEED,
               max_iter: int = MAX_ITER, parallelism: int = 8, method: str = "batched"
               ) -> DataFrame:
    """Euclidean k-means over day curves; one row per group.

    Columns: group_id, load (centre), n_days, cost (the group's sum of
    squared distances).  ``method`` is ``batched`` (all starts advance in
    one Spark job per iteration) or ``mllib`` (one MLlib fit per start).
    """
    spark = profiles.sparkSession
    points = cached_vectors(profiles, features=method != "batched")
    try:
        centres = best_centres(points, [k], n_init, seed, max_iter, parallelism, method)[k]
        centres, stats = polish(points.select("load"), centres)
    finally:
        points.unpersist()
    rows = [(int(r["group_id"]), centres[r["group_id"]], int(r["n_days"]), float(r["cost"]))
            for r in stats]
    return spark.createDataFrame(rows, "group_id int, load array<double>, n_days bigint, cost double")


def centroid_table(centroids: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Centres as (group, slot, hour, watts rounded half-even to 2 places, run_ts) rows."""
    return (centroids.select("group_id", F.posexplode("load").alias("slot", "v"))
            .select(F.col("group_id").cast("int").alias("group_id"),
                    F.col("slot").cast("int").alias("slot"),
                    (F.col("slot") / 4.0).alias("hour"),
                    F.bround(F.col("v").cast("decimal(38,10)"), 2).cast("double").alias("w"),
                    F.lit(run_ts).cast("timestamp_ntz").alias("run_ts")))


def label_days(profiles: DataFrame, centroids: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every clean day with the group of its nearest centre and the run time."""
    centres = collect_centroids(centroids)
    return (assign(profiles, centres).drop("d2")
            .withColumn("run_ts", F.lit(run_ts).cast("timestamp_ntz")))


def _to_cents(col: str) -> F.Column:
    return nearest_long(F.col(col) * 100)


def weekday_profile(profiles: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Mean curve and mean daily peak, base and energy per household and ISO weekday.

    One aggregation keyed by (user_id, week_id): slot sums are exact integer
    hundredths, partially aggregated before the shuffle, then each mean is
    rounded half to even.
    """
    c = F.transform(F.col("load"), lambda x: nearest_long(x * 100))
    days = profiles.select("user_id", iso_weekday("date").alias("week_id"), c.alias("c"),
                           _to_cents("total_load").alias("t"), _to_cents("max_load").alias("mx"),
                           _to_cents("min_load").alias("mn"))
    agg = days.groupBy("user_id", "week_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("t").alias("st"), F.sum("mx").alias("smx"),
        F.sum("mn").alias("smn"),
        F.array(*[F.sum(F.col("c")[s]) for s in range(slots)]).alias("sums"))

    def mean(col: str) -> F.Column:
        return F.expr(half_even_div(col, "n_days")) / 100.0

    return agg.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("week_id").cast("int").alias("week_id"),
        F.expr("transform(sums, x -> " + half_even_div("x", "n_days") + " / 100D)").alias("load"),
        mean("st").alias("avg_total_load"), mean("smx").alias("avg_max_load"),
        mean("smn").alias("avg_min_load"),
        F.col("n_days").cast("long").alias("n_days"))


def assign_weekday_group(weekday: DataFrame, centroids: DataFrame) -> DataFrame:
    """Nearest given centre for each household-weekday mean curve, and its distance."""
    centres = collect_centroids(centroids)
    return assign(weekday, centres).select(
        "user_id", "week_id", F.col("group_id").cast("int").alias("group_id"),
        F.sqrt("d2").alias("distance"))


def group_members(groups: DataFrame) -> DataFrame:
    """Rows (household-weekdays, not distinct users) per group present."""
    return groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))


def group_share(labelled: DataFrame) -> DataFrame:
    """Labelled days per group and their percentage of all labelled days.

    The total is a window sum over the per-group counts (one row per group).
    """
    per = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("days"))
    total = F.sum("days").over(Window.partitionBy())
    return per.select(F.col("group_id").cast("int").alias("group_id"), "days",
                      (F.lit(100.0) * F.col("days") / total).alias("pct"))


def centroid_stats(centroids: DataFrame) -> DataFrame:
    """Mean, sample std, min, interpolated quartiles and max over each centre's slots."""
    return (centroids.select("group_id", F.explode("load").alias("v"))
            .groupBy("group_id")
            .agg(F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                 F.min("v").alias("min"),
                 F.percentile("v", 0.25).alias("q1"), F.percentile("v", 0.5).alias("q2"),
                 F.percentile("v", 0.75).alias("q3"), F.max("v").alias("max"))
            .select(F.col("group_id").cast("int").alias("group_id"), "mean", "std", "min",
                    "q1", "q2", "q3", "max"))


def num_groups(groups: DataFrame) -> DataFrame:
    """Number of distinct groups assigned."""
    return groups.agg(F.count_distinct("group_id").alias("num_groups"))


def choose_k(profiles: DataFrame, ks=range(2, 9), n_init: int = N_INIT, seed: int = SEED,
             max_iter: int = MAX_ITER, parallelism: int = 8, method: str = "batched") -> DataFrame:
    """Sweep cluster counts: cost and silhouette per k, the best silhouette chosen.

    The silhouette is MLlib's, over squared Euclidean distances: it needs
    only per-cluster statistics, where the plain Euclidean form would need
    every pair of days.
    """
    spark = profiles.sparkSession
    ks = list(ks)
    points = cached_vectors(profiles)
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="group_id",
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    try:
        best = best_centres(points, ks, n_init, seed, max_iter, parallelism, method)
        rows = []
        for k in ks:
            centres, stats = polish(points.select("load"), best[k])
            scored = assign(points, list(enumerate(centres)))
            sil = evaluator.evaluate(scored) if len(centres) > 1 else float("nan")
            rows.append((int(k), float(sum(r["cost"] for r in stats)), float(sil)))
    finally:
        points.unpersist()
    best_k = max(rows, key=lambda r: (-math.inf if math.isnan(r[2]) else r[2], -r[0]))[0]
    return spark.createDataFrame([(k, c, s, k == best_k) for k, c, s in rows],
                                 "k int, cost double, silhouette double, chosen boolean")


def segment_days(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Household-weekday groups from given centres (weekday means, then nearest)."""
    return assign_weekday_group(weekday_profile(profiles), centroids).select(
        "user_id", "week_id", "group_id")


# Reference SQL (DuckDB) for the queries scored against the planted centre
# shapes (250 W everywhere, plus 900 W where slot div 32 equals the group).
WEEKDAY_CTE = _PROFILES_CTE + """
, day_slots AS (
  SELECT user_id, isodow(date) AS week_id, date, slot, c FROM clean
),
weekday_slots AS (
  SELECT user_id, week_id, slot, count(*) AS n, sum(c) AS s FROM day_slots
  GROUP BY user_id, week_id, slot
),
weekday_days AS (
  SELECT user_id, isodow(date) AS week_id, count(*) AS n,
         sum(CAST(round(total_load * 100) AS BIGINT)) AS st,
         sum(CAST(round(max_load * 100) AS BIGINT)) AS smx,
         sum(CAST(round(min_load * 100) AS BIGINT)) AS smn
  FROM profiles GROUP BY user_id, isodow(date)
),
weekday AS (
  SELECT w.user_id, CAST(w.week_id AS INTEGER) AS week_id,
         list(CAST(s // n + CASE WHEN 2 * (s % n) > n THEN 1 WHEN 2 * (s % n) = n THEN (s // n) % 2
                              ELSE 0 END AS DOUBLE) / 100 ORDER BY slot) AS load
  FROM weekday_slots w GROUP BY w.user_id, w.week_id
),
weekday_profile AS (
  SELECT w.user_id, w.week_id, w.load,
         CAST(st // n + CASE WHEN 2 * (st % n) > n THEN 1 WHEN 2 * (st % n) = n THEN (st // n) % 2
                         ELSE 0 END AS DOUBLE) / 100 AS avg_total_load,
         CAST(smx // n + CASE WHEN 2 * (smx % n) > n THEN 1 WHEN 2 * (smx % n) = n THEN (smx // n) % 2
                          ELSE 0 END AS DOUBLE) / 100 AS avg_max_load,
         CAST(smn // n + CASE WHEN 2 * (smn % n) > n THEN 1 WHEN 2 * (smn % n) = n THEN (smn // n) % 2
                          ELSE 0 END AS DOUBLE) / 100 AS avg_min_load,
         CAST(n AS BIGINT) AS n_days
  FROM weekday w JOIN weekday_days d ON d.user_id = w.user_id AND d.week_id = w.week_id
),
weekday_dist AS (
  SELECT p.user_id, p.week_id, g.group_id,
         sum(power(v.x - (250 + CASE WHEN (v.i - 1) // 32 = g.group_id THEN 900 ELSE 0 END), 2)) AS d2
  FROM weekday_profile p,
       (SELECT unnest(load) AS x, generate_subscripts(load, 1) AS i, user_id, week_id
        FROM weekday_profile) v,
       (SELECT CAST(range AS INTEGER) AS group_id FROM range(3)) g
  WHERE v.user_id = p.user_id AND v.week_id = p.week_id
  GROUP BY p.user_id, p.week_id, g.group_id
),
weekday_groups AS (
  SELECT user_id, week_id, group_id, sqrt(d2) AS distance FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, week_id ORDER BY d2, group_id) AS rn
    FROM weekday_dist) WHERE rn = 1
),
day_dist AS (
  SELECT user_id, date, group_id, d2 FROM (
    SELECT d.user_id, d.date, g.group_id,
           sum(power(CAST(d.c AS DOUBLE) / 100
                     - (250 + CASE WHEN d.slot // 32 = g.group_id THEN 900 ELSE 0 END), 2)) AS d2
    FROM clean d, (SELECT CAST(range AS INTEGER) AS group_id FROM range(3)) g
    GROUP BY d.user_id, d.date, g.group_id)
),
day_groups AS (
  SELECT user_id, date, group_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, date ORDER BY d2, group_id) AS rn
    FROM day_dist) WHERE rn = 1
)
"""

WEEKDAY_PROFILE_SQL = WEEKDAY_CTE + """
SELECT user_id, week_id, load, avg_total_load, avg_max_load, avg_min_load, n_days
FROM weekday_profile
"""

ASSIGN_WEEKDAY_GROUP_SQL = WEEKDAY_CTE + """
SELECT user_id, week_id, group_id, distance FROM weekday_groups
"""

GROUP_MEMBERS_SQL = WEEKDAY_CTE + """
SELECT group_id, count(*) AS members FROM weekday_groups GROUP BY group_id
"""

LABEL_DAYS_SQL = WEEKDAY_CTE + """
SELECT p.day_key, p.user_id, p.date, p.load, p.max_load, p.min_load, p.total_load,
       g.group_id, (SELECT max(ingested_at) FROM meter_readings) AS run_ts
FROM profiles p JOIN day_groups g ON g.user_id = p.user_id AND g.date = p.date
"""

GROUP_SHARE_SQL = WEEKDAY_CTE + """
SELECT group_id, count(*) AS days, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM day_groups GROUP BY group_id
"""
