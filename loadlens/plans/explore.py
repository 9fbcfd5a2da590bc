"""Jobs exploring and preparing the household tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import explore as E
from loadlens.operators import prepare as R
from loadlens.sources.store import TableStore
from loadlens.sources.tables import read_table


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_profiles")


def column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, non-null count, type and missing flag of each customer column."""
    return E.column_profile(customers(spark, tables_dir))


def describe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact summary statistics of the numeric customer columns."""
    return E.describe(customers(spark, tables_dir))


def approx_describe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric reading column, approximate quartiles."""
    return E.describe(read_table(spark, tables_dir, "meter_readings"), approx=True)


def histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freedman-Diaconis density histograms of the numeric customer columns."""
    return E.histogram(customers(spark, tables_dir))


def density_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel densities of the numeric customer columns."""
    return E.density_curve(customers(spark, tables_dir))


def pair_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r and 2-D bin counts of every pair of numeric customer columns."""
    return E.pair_grid(customers(spark, tables_dir))


def head_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10 customers by user_id."""
    return E.head(customers(spark, tables_dir))


def drop_na_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers complete in user_id, residents, floor_area and dwelling_type."""
    return R.drop_na(customers(spark, tables_dir).select(
        "user_id", "residents", "floor_area", "dwelling_type"))


def fill_zero_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air-conditioner and TV counts with missing counts set to 0."""
    return R.fill_zero(read_table(spark, tables_dir, "appliance_counts").select(
        "user_id", "num_ac", "num_tv"))


def fill_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor area and house age with missing values set to the column mean."""
    return R.fill_mean(customers(spark, tables_dir).select("user_id", "floor_area", "house_age"),
                       ["floor_area", "house_age"])


def fill_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor area and house age with missing values set to the exact median."""
    return R.fill_median(customers(spark, tables_dir).select("user_id", "floor_area", "house_age"),
                         ["floor_area", "house_age"])


def feature_cross_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor area per working member as a crossed feature."""
    c = customers(spark, tables_dir)
    out = R.feature_cross(c, "floor_area", "working_members", "/")
    return out.select("user_id", F.col("floor_area").cast("double").alias("a"),
                      F.col("working_members").cast("double").alias("b"),
                      F.col("`floor_area/working_members`").alias("value"))


def min_max_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor area and house age scaled to 0..1; the statistics are stored."""
    df = customers(spark, tables_dir).select("user_id", "floor_area", "house_age")
    scaled, stats = R.min_max_scale(df, ["floor_area", "house_age"])
    TableStore(spark).write("customer_min_max", stats)
    return scaled


def standardize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor area and house age as z-scores; mean, std and median are stored."""
    df = customers(spark, tables_dir).select("user_id", "floor_area", "house_age")
    scaled, report = R.standardize(df, {"floor_area": "z", "house_age": "z"})
    TableStore(spark).write("customer_scaling_report", report)
    return scaled


def one_hot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwelling type as one 0/1 column per stored value."""
    return R.one_hot(customers(spark, tables_dir).select("user_id", "dwelling_type"),
                     "dwelling_type")


def random_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers split 80/20 by a seeded hash of user_id."""
    return R.random_split(customers(spark, tables_dir), "user_id", 0.2, 0).select(
        "user_id", "split")


def stratified_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers split 80/20 within each dwelling type as stored."""
    c = customers(spark, tables_dir)
    return R.stratified_split(c, "dwelling_type", "user_id", 0.2, 0).select(
        "user_id", F.col("dwelling_type").alias("class"), "split")
