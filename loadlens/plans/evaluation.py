"""Jobs over labelled days: test users, example labels and evaluation metrics.

The labelled data comes from the stored readings.  Each clean day carries
the group of its nearest planted shape (its own label); each household-
weekday carries the group of its mean weekday curve.  Treating the weekday
group as a prediction of the day's group gives an evaluation set with real
disagreements, on which the metric jobs run.  Reconstruction errors are
measured against the group centres, and a group's threshold is the mean
error of its own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.functions.keys import iso_weekday
from loadlens.operators import anomaly as A
from loadlens.operators import context as C
from loadlens.operators import examples as X
from loadlens.operators import experiments as Q
from loadlens.operators import metrics as M
from loadlens.operators import segments as S
from loadlens.operators.segments import WEEKDAY_CTE
from loadlens.plans.segments import profiles
from loadlens.sources.tables import read_table


def user_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household-weekday groups under the planted shapes."""
    return S.segment_days(profiles(spark, tables_dir), S.ideal_shapes(spark))


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean days with their own group (label) and their weekday group (prediction)."""
    days = S.assign(profiles(spark, tables_dir), S.collect_centroids(S.ideal_shapes(spark)))
    g = user_groups(spark, tables_dir).select(
        "user_id", "week_id", F.col("group_id").alias("prediction"))
    return (days.select("user_id", "date", F.col("group_id").alias("label"))
            .withColumn("week_id", iso_weekday("date"))
            .join(g, ["user_id", "week_id"], "left"))


def top_users_per_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two households with most weekdays in each group."""
    return X.top_users_per_group(user_groups(spark, tables_dir), 2)


def user_holdout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters split into train and test by the top users of each group."""
    meters = read_table(spark, tables_dir, "ami_meters")
    test = X.top_users_per_group(user_groups(spark, tables_dir), 2)
    return X.user_holdout(meters, test).select("user_id", "split")


def labelled_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters of households that have a weekday group."""
    return X.labelled_users(read_table(spark, tables_dir, "ami_meters"),
                            user_groups(spark, tables_dir))


def weather_places(spark: SparkSession, tables_dir: str, humidity: bool = False) -> DataFrame:
    """Day vectors of every weather place: station areas, and city averages."""
    weather = read_table(spark, tables_dir, "weather_obs")
    areas = C.weather_day_vector(weather, place="area", humidity=humidity)
    cities = C.weather_day_vector(C.city_weather_mean(weather), place="city", humidity=humidity)
    return areas.unionByName(cities)


def weekday_label_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One example per household and weather date whose weekday has a group."""
    meters = read_table(spark, tables_dir, "ami_meters")
    places = C.weather_fallback_join(meters, read_table(spark, tables_dir, "weather_obs"))
    return X.weekday_label_join(user_groups(spark, tables_dir), places,
                                weather_places(spark, tables_dir))


def binary_label_job(spark: SparkSession, tables_dir: str, group: int = 0) -> DataFrame:
    """Labelled days with a 0/1 target for one group."""
    days = labelled(spark, tables_dir).select("user_id", "date", "label")
    return X.binary_label(days, group)


def accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a day's group equals its household-weekday group."""
    return M.accuracy(labelled(spark, tables_dir))


def f1_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-group and macro F1 of weekday groups as predictions of day groups."""
    return M.f1_score(labelled(spark, tables_dir))


def centre_errors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Errors of every clean day against each centre, and per-group thresholds."""
    days = profiles(spark, tables_dir)
    shapes = S.ideal_shapes(spark)
    errors = A.centroid_errors(days, shapes)
    own = S.assign(days, S.collect_centroids(shapes)).select("user_id", "date", "group_id")
    thresholds = (errors.join(own, ["user_id", "date", "group_id"])
                  .groupBy("group_id").agg(F.avg("mse").alias("threshold_mse")))
    return errors, thresholds


def anomaly_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean day accepted into or rejected from each group by its centre error."""
    errors, thresholds = centre_errors(spark, tables_dir)
    return A.anomaly_flag(errors, thresholds)


def anomaly_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: binarised accuracy, hit rate and F1 of the centre-error flags."""
    flags = anomaly_flag_job(spark, tables_dir)
    truth = labelled(spark, tables_dir).select("user_id", "date", "label")
    return M.anomaly_metrics(flags.join(truth, ["user_id", "date"]))


def energy_mae_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kWh gap between the predicted group centres and the test users' mean day."""
    days = profiles(spark, tables_dir)
    shapes = S.ideal_shapes(spark)
    test = X.top_users_per_group(user_groups(spark, tables_dir), 2)
    predicted = (S.assign(days, S.collect_centroids(shapes))
                 .join(test.select("user_id").distinct(), "user_id", "left_semi"))
    return M.energy_mae(predicted, shapes, test, days)


def latest_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored version of each named model."""
    return Q.latest_model(read_table(spark, tables_dir, "model_catalog"))


def catalog_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model with its logged evaluations."""
    return Q.catalog_query(read_table(spark, tables_dir, "model_catalog"),
                           read_table(spark, tables_dir, "evaluation_records"))


def dataset_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered example set."""
    return Q.dataset_listing(read_table(spark, tables_dir, "dataset_catalog"))


def evaluation_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged test score."""
    return Q.evaluation_listing(read_table(spark, tables_dir, "evaluation_records"))


# Reference SQL (DuckDB) over the stored tables.
LABELLED_CTE = WEEKDAY_CTE + """
, labelled AS (
  SELECT d.user_id, d.date, d.group_id AS label, w.group_id AS prediction
  FROM day_groups d LEFT JOIN weekday_groups w
    ON w.user_id = d.user_id AND w.week_id = isodow(d.date)
),
top_users AS (
  SELECT group_id, user_id, weekdays, rank FROM (
    SELECT group_id, user_id, count(*) AS weekdays,
           row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, user_id) AS rank
    FROM weekday_groups GROUP BY group_id, user_id) WHERE rank <= 2
),
errors AS (
  SELECT user_id, date, group_id, d2 / 96 AS mse FROM day_dist
),
thresholds AS (
  SELECT e.group_id, avg(e.mse) AS threshold_mse
  FROM errors e JOIN day_groups g ON g.user_id = e.user_id AND g.date = e.date
   AND g.group_id = e.group_id
  GROUP BY e.group_id
),
flags AS (
  SELECT e.user_id, e.date, e.group_id,
         CASE WHEN e.mse < 1.2 * t.threshold_mse THEN e.group_id ELSE -1 END AS prediction
  FROM errors e JOIN thresholds t ON t.group_id = e.group_id
)
"""

TOP_USERS_PER_GROUP_SQL = LABELLED_CTE + """
SELECT CAST(group_id AS INTEGER) AS group_id, user_id, CAST(weekdays AS BIGINT) AS weekdays,
       CAST(rank AS INTEGER) AS rank FROM top_users
"""

USER_HOLDOUT_SQL = LABELLED_CTE + """
SELECT user_id, CASE WHEN user_id IN (SELECT user_id FROM top_users) THEN 'test' ELSE 'train' END
       AS split
FROM ami_meters
"""

LABELLED_USERS_SQL = LABELLED_CTE + """
SELECT user_id, location_city, location_area FROM ami_meters
WHERE user_id IN (SELECT user_id FROM weekday_groups)
"""

BINARY_LABEL_SQL = LABELLED_CTE + """
SELECT user_id, date, label, CASE WHEN label = 0 THEN 1 ELSE 0 END AS target FROM labelled
"""

ACCURACY_SQL = LABELLED_CTE + """
SELECT count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM labelled
"""

F1_SCORE_SQL = LABELLED_CTE + """
, cls AS (SELECT label AS c FROM labelled WHERE label IS NOT NULL
          UNION SELECT prediction FROM labelled WHERE prediction IS NOT NULL),
per AS (
  SELECT c AS class,
         coalesce(2.0 * (SELECT count(*) FROM labelled WHERE label = c AND prediction = c)
                  / nullif((SELECT count(*) FROM labelled WHERE label = c)
                           + (SELECT count(*) FROM labelled WHERE prediction = c), 0), 0.0) AS f1
  FROM cls
)
SELECT CAST(class AS INTEGER) AS class, f1 FROM per
UNION ALL SELECT NULL, avg(f1) FROM per
"""

ANOMALY_FLAG_SQL = LABELLED_CTE + """
SELECT user_id, date, group_id, CAST(prediction AS INTEGER) AS prediction FROM flags
"""

ANOMALY_METRICS_SQL = LABELLED_CTE + """
, j AS (
  SELECT f.group_id, CASE WHEN l.label = f.group_id THEN 1 ELSE 0 END AS truth,
         CASE WHEN f.prediction = f.group_id THEN 1 ELSE 0 END AS pred,
         CASE WHEN f.prediction = l.label THEN 1 ELSE 0 END AS hit
  FROM flags f JOIN labelled l ON l.user_id = f.user_id AND l.date = f.date
)
SELECT group_id, avg(CASE WHEN truth = pred THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CAST(hit AS DOUBLE)) AS hit_rate,
       coalesce(2.0 * count(*) FILTER (WHERE truth = 1 AND pred = 1)
                / nullif(2 * count(*) FILTER (WHERE truth = 1 AND pred = 1)
                         + count(*) FILTER (WHERE truth <> 1 AND pred = 1)
                         + count(*) FILTER (WHERE truth = 1 AND pred <> 1), 0), 0.0) AS f1
FROM j GROUP BY group_id
"""

ENERGY_MAE_SQL = LABELLED_CTE + """
, energy AS (
  SELECT CAST(range AS INTEGER) AS group_id, (96 * 250 + 32 * 900) * 0.25 / 1000 AS e FROM range(3)
),
target AS (
  SELECT avg(u) AS t FROM (
    SELECT user_id, avg(total_load / 1000) AS u FROM profiles
    WHERE user_id IN (SELECT user_id FROM top_users) GROUP BY user_id)
)
SELECT avg(abs(e.e - t.t)) AS mae
FROM day_groups d JOIN energy e ON e.group_id = d.group_id, target t
WHERE d.user_id IN (SELECT user_id FROM top_users)
"""
