"""Training examples: household, tax and weather vectors with a weekday-group label.

Household features are filled and min-max scaled with statistics fitted on
the training households only; weather is smoothed per station, scaled per
station and per city with statistics of the training period, and turned
into one vector per place and date; each household takes the weather of its
district station, else its city's average.  An example is a household on a
weather date whose weekday has a group.  The split is by held-out users
(the top users of each group) or, without them, by date.

The built example set is written once per input and parameter set and read
by later jobs, so model jobs do not rebuild it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import context as C
from loadlens.operators import examples as X
from loadlens.operators import households as H
from loadlens.operators import prepare as R
from loadlens.operators import profiles as P
from loadlens.operators import segments as S
from loadlens.sources.store import TableStore, input_fingerprint, materialized
from loadlens.sources.tables import APPLIANCE_COLUMNS, CUSTOMER_COLUMNS, read_table, table_path

HOUSEHOLD_FEATURES = ([c for c, t in CUSTOMER_COLUMNS if c != "dwelling_type"]
                      + [c for c, _ in APPLIANCE_COLUMNS] + [f"issue_{i}" for i in range(1, 7)])
INPUTS = ["meter_readings", "ami_meters", "customer_profiles", "appliance_counts",
          "power_bills", "tax_statistics", "weather_obs"]


def fitted_groups(spark: SparkSession, tables_dir: str, k: int = S.K, n_init: int = S.N_INIT,
                  store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """k-means centres of the clean days and the household-weekday groups they give.

    The clean days are written too, so that the readings are scanned once for both.
    """
    store = store or TableStore(spark)
    source = input_fingerprint(spark, [table_path(tables_dir, "meter_readings")])
    key = f"{source}-k{k}-n{n_init}"

    def days() -> DataFrame:
        return materialized(store, "clean_days", source, lambda: P.load_profiles(
            read_table(spark, tables_dir, "meter_readings")))

    centres = materialized(store, "fitted_centroids", key,
                           lambda: S.kmeans_fit(days(), k=k, n_init=n_init))
    groups = materialized(store, "fitted_user_groups", key,
                          lambda: S.segment_days(days(), centres))
    return centres, groups


def household_vectors(households: DataFrame, train_users: DataFrame,
                      features=HOUSEHOLD_FEATURES, key: str = "user_id") -> DataFrame:
    """``user_vec`` per ``key``: features filled with the training mean, then min-max scaled.

    Both statistics come from the training households (filling with the mean
    leaves min and max unchanged, so one aggregate pass fits both); a
    constant feature scales to 0 so that it never invalidates an example.
    The vector is one array expression over the features with the fitted
    statistics as literal arrays.
    """
    feats = list(features)
    train = households.join(train_users, "user_id", "left_semi")
    stats = R.fit_vector_stats(train, feats)
    return households.select(key, R.scaled_vector(feats, stats).alias("user_vec"))


def weather_vectors(weather: DataFrame, train_until: dt.date | None, humidity: bool = False,
                    width: int = 3) -> DataFrame:
    """Day vectors of station areas and city averages from smoothed, scaled weather.

    Scaling statistics come from days before ``train_until`` when given.
    """
    lo, hi = weather.agg(F.min(F.to_date("report_time")), F.max(F.to_date("report_time"))).first()
    one = dt.timedelta(days=1)
    # the window leaves its bounds out, and every stored date is wanted
    inside = C.weather_window(weather, lo and lo - one, hi and hi + one, humidity=True)
    smooth = C.rolling_median(inside, width=width)
    fit = smooth if train_until is None else smooth.where(F.to_date("report_time") < F.lit(train_until))
    areas, _ = C.group_min_max(smooth, ["area"], fit=fit)
    with_city = smooth.withColumn("city", C.weather_city("area"))
    fit_city = with_city if train_until is None else with_city.where(
        F.to_date("report_time") < F.lit(train_until))
    city_scaled, _ = C.group_min_max(with_city, ["city"], fit=fit_city)
    cities = (city_scaled.groupBy("city", "report_time")
              .agg(F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity")))
    return (C.weather_day_vector(areas, place="area", humidity=humidity)
            .unionByName(C.weather_day_vector(cities, place="city", humidity=humidity)))


def home_key() -> Column:
    """A household at one address: user, city and district as text, nulls kept apart."""
    return F.concat_ws("\x1f", "user_id", *[F.coalesce(c, F.lit("\0"))
                                            for c in ("location_city", "location_area")])


def build_examples(spark: SparkSession, tables_dir: str, by_users: bool = True,
                   test_per_group: int = 2, days: int = 30, humidity: bool = False,
                   k: int = S.K, n_init: int = S.N_INIT, among: DataFrame | None = None,
                   median_income: bool = False) -> DataFrame:
    """The full example table (see the module docstring); lazily planned.

    ``among`` names the users from whom test users are taken (default: all with a group).
    With ``median_income``, each year of ``tax_vec`` holds the district's median income after its mean.
    """
    def t(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    _, groups = fitted_groups(spark, tables_dir, k, n_init)
    # a household that moved has a row per address, each with that district's tax and weather
    meters = t("ami_meters").select("user_id", "location_city", "location_area").distinct()
    households = H.household_join(meters, t("customer_profiles"), t("appliance_counts"),
                                  t("power_bills"))
    households = R.one_hot(households.withColumn("dwelling", F.lower(F.trim("dwelling_type"))), "dwelling")
    features = HOUSEHOLD_FEATURES + [c for c in households.columns if c.startswith("dwelling_")
                                     and c != "dwelling_type"]
    households = X.labelled_users(households, groups).withColumn("home", home_key())
    weather = t("weather_obs")
    if by_users:
        choice = groups if among is None else groups.join(among, "user_id", "left_semi")
        test_users = X.top_users_per_group(choice, test_per_group).select("user_id").distinct()
        train_users = households.select("user_id").distinct().join(test_users, "user_id", "left_anti")
        cut = None
    else:
        _, hi = weather.agg(F.min(F.to_date("report_time")), F.max(F.to_date("report_time"))).first()
        cut = hi + dt.timedelta(days=1) - dt.timedelta(days=days)
        test_users = None
        train_users = households.select("user_id").distinct()
    users = household_vectors(households, train_users, features, key="home")
    homes = meters.select("user_id", home_key().alias("home"))
    addressed = meters.withColumn("user_id", home_key())
    income = [*C.TAX_ATTRIBUTES, "median_income"] if median_income else C.TAX_ATTRIBUTES
    tax = C.tax_join(addressed, C.tax_ingest(t("tax_statistics")), attributes=income).select(
        F.col("user_id").alias("home"), "tax_vec")
    places = C.weather_fallback_join(addressed, weather).select(F.col("user_id").alias("home"), "place").join(
        homes, "home").join(users, "home").join(tax, "home")
    ex = X.weekday_label_join(groups, places, weather_vectors(weather, cut, humidity)).select(
        "user_id", "date", "user_vec", "tax_vec", "weather_vec", "label")
    ex = X.valid_examples(ex)
    if by_users:
        # The join strategy is left to AQE, which broadcasts the list only when its
        # measured size is under the broadcast threshold.
        flagged = test_users.withColumn("_t", F.lit(True))
        ex = (ex.join(flagged, "user_id", "left")
              .withColumn("split", F.when(F.col("_t"), "test").otherwise("train")).drop("_t"))
    else:
        ex = C.time_split(ex.withColumn("report_time", F.col("date").cast("timestamp_ntz")),
                          cut + dt.timedelta(days=days), days).drop("report_time")
    return ex


def training_examples(spark: SparkSession, tables_dir: str, by_users: bool = True,
                      test_per_group: int = 2, days: int = 30, humidity: bool = False,
                      k: int = S.K, n_init: int = S.N_INIT, among: DataFrame | None = None,
                      among_name: str = "", median_income: bool = False) -> DataFrame:
    """The example table, built once per input and parameter set and then read back.

    ``among_name`` tells the users of ``among`` apart from others.
    """
    params = json.dumps([by_users, test_per_group, days, humidity, k, n_init,
                         *([among_name] if among_name else []), *([median_income] if median_income else [])])
    key = input_fingerprint(spark, [table_path(tables_dir, n) for n in INPUTS])
    key = f"{key}-{hashlib.sha256(params.encode()).hexdigest()[:10]}"
    return materialized(TableStore(spark), "training_examples", key,
                        lambda: build_examples(spark, tables_dir, by_users, test_per_group,
                                               days, humidity, k, n_init, among, median_income))


def unseen_household_examples(spark: SparkSession, tables_dir: str, test_per_group: int = 2) -> DataFrame:
    """Examples tested on the top users of each group, taken from the households that have examples."""
    users = training_examples(spark, tables_dir, by_users=False).select("user_id").distinct()
    return training_examples(spark, tables_dir, test_per_group=test_per_group, among=users, among_name="with examples")


def training_examples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled household-day examples split by held-out top users of each group."""
    return training_examples(spark, tables_dir)
