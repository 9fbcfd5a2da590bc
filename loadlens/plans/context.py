"""Jobs over the household, billing, tax and weather tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import context as C
from loadlens.operators import households as H
from loadlens.sources.store import TableStore
from loadlens.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def households(spark: SparkSession, tables_dir: str, **flags) -> DataFrame:
    return H.household_join(_t(spark, tables_dir, "ami_meters"),
                            _t(spark, tables_dir, "customer_profiles"),
                            _t(spark, tables_dir, "appliance_counts"),
                            _t(spark, tables_dir, "power_bills"), **flags)


def household_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters joined with customer, appliance and pivoted billing columns."""
    return households(spark, tables_dir)


def household_download_job(spark: SparkSession, tables_dir: str,
                           start: str = "2018-01-01", end: str = "2018-12-31") -> DataFrame:
    """The households table for a billing date range, written to the store."""
    out = H.household_download(_t(spark, tables_dir, "ami_meters"),
                               _t(spark, tables_dir, "customer_profiles"),
                               _t(spark, tables_dir, "appliance_counts"),
                               _t(spark, tables_dir, "power_bills"), start, end)
    store = TableStore(spark)
    store.write("households", out)
    return store.read("households")


def billing_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user with the kWh of each bimonthly period of 2018."""
    return H.billing_pivot(_t(spark, tables_dir, "power_bills"))


def bill_range_scan_job(spark: SparkSession, tables_dir: str, start: str | None = "2018-01-01",
                        end: str | None = "2018-12-31") -> DataFrame:
    """Bills created in an inclusive date range."""
    return H.bill_range_scan(_t(spark, tables_dir, "power_bills"), start, end)


# Stored table that each part of the intake survey replaces.
SURVEY_TABLES = {"meters": "ami_meters", "customers": "customer_profiles",
                 "appliances": "appliance_counts", "bills": "power_bills"}


def survey_upload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the intake survey and replace the meters, customers, appliances and bills tables."""
    parts = H.survey_parts(_t(spark, tables_dir, "household_survey"))
    store = TableStore(spark)
    for name, df in parts.items():
        store.write(SURVEY_TABLES[name], df)
    return store.read(SURVEY_TABLES["bills"])


def split_by_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey as (group, user_id, values) rows by column prefix."""
    return H.split_by_prefix(_t(spark, tables_dir, "household_survey"))


def drop_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey with every customer, appliance and bill feature removed."""
    survey = _t(spark, tables_dir, "household_survey")
    keep = {"user_id", "location_city", "location_area"}
    return H.drop_features(survey, [c for c in H.feature_names(survey) if c not in keep])


def geocode_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District centre coordinates of each meter."""
    return H.geocode_lookup(_t(spark, tables_dir, "ami_meters"),
                            _t(spark, tables_dir, "district_centres"))


def tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.tax_ingest(_t(spark, tables_dir, "tax_statistics"))


def tax_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked tax table, written to the store."""
    store = TableStore(spark)
    store.write("tax", tax(spark, tables_dir))
    return store.read("tax")


def tax_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter with its district's scaled mean-income history."""
    return C.tax_join(_t(spark, tables_dir, "ami_meters"), tax(spark, tables_dir))


def area_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather areas and meter districts in one (city, region) form."""
    return C.area_parts(_t(spark, tables_dir, "weather_obs"), _t(spark, tables_dir, "ami_meters"))


def weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "weather_obs")


def _date_span(df: DataFrame) -> tuple[dt.date, dt.date]:
    r = df.agg(F.min(F.to_date("report_time")), F.max(F.to_date("report_time"))).first()
    return r[0], r[1]


def weather_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather of the complete days: strictly between the first and last report dates."""
    w = weather(spark, tables_dir)
    lo, hi = _date_span(w)
    return C.weather_window(w, lo, hi)


def rolling_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's series smoothed with a centred rolling median of width 3."""
    return C.rolling_median(weather(spark, tables_dir))


def city_weather_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average scaled weather of each city's stations per report time."""
    return C.city_weather_mean(weather(spark, tables_dir))


def weather_day_vector_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One temperature vector per station area and date."""
    return C.weather_day_vector(weather(spark, tables_dir), place="area")


def weather_fallback_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's weather source: district station, else city average."""
    return C.weather_fallback_join(_t(spark, tables_dir, "ami_meters"), weather(spark, tables_dir))


def group_min_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather min-max scaled per station area; the statistics are stored."""
    scaled, stats = C.group_min_max(weather(spark, tables_dir), ["area"])
    TableStore(spark).write("weather_min_max_area", stats)
    return scaled


def group_standardize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather z-scored per station area."""
    scaled, _ = C.group_standardize(weather(spark, tables_dir), ["area"])
    return scaled


def time_split_job(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Weather rows split into train and test at ``days`` before the end of the data."""
    w = weather(spark, tables_dir)
    _, hi = _date_span(w)
    return C.time_split(w, hi + dt.timedelta(days=1), days).select("area", "report_time", "split")


def csv_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers written as the current headed CSV plus a backup named by the run time."""
    from loadlens.sources.csv import write_csv
    c = _t(spark, tables_dir, "customer_profiles").select(
        "user_id", "residents", "floor_area", "dwelling_type")
    current, _ = write_csv(c, "customers_csv", dt.datetime.now())
    return spark.read.schema(c.schema).option("header", True).csv(current)


def json_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model catalog as one JSON record per row."""
    from loadlens.sources.jsonio import to_json_rows
    return to_json_rows(_t(spark, tables_dir, "model_catalog"))
