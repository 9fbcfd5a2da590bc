"""Household, billing, tax and weather operators."""

from __future__ import annotations

import datetime as dt

import pytest

from sqlcheck import assert_same, duck
from loadlens.operators import context as C
from loadlens.operators import households as H
from loadlens.plans import context as jobs

QUERIES = [
    (jobs.billing_pivot_job, H.BILLING_PIVOT_SQL),
    (jobs.household_join_job, H.HOUSEHOLD_JOIN_SQL),
    (jobs.household_download_job, H.HOUSEHOLD_DOWNLOAD_SQL),
    (jobs.bill_range_scan_job, H.BILL_RANGE_SCAN_SQL),
    (jobs.survey_upload_job, H.SURVEY_UPLOAD_SQL),
    (jobs.geocode_lookup_job, H.GEOCODE_LOOKUP_SQL),
    (jobs.drop_features_job, H.DROP_FEATURES_SQL),
    (jobs.tax_ingest_job, C.TAX_INGEST_SQL),
    (jobs.tax_join_job, C.TAX_JOIN_SQL),
    (jobs.area_parts_job, C.AREA_PARTS_SQL),
    (jobs.weather_window_job, C.WEATHER_WINDOW_SQL),
    (jobs.rolling_median_job, C.ROLLING_MEDIAN_SQL),
    (jobs.city_weather_mean_job, C.CITY_WEATHER_MEAN_SQL),
    (jobs.weather_day_vector_job, C.WEATHER_DAY_VECTOR_SQL),
    (jobs.weather_fallback_join_job, C.WEATHER_FALLBACK_JOIN_SQL),
    (jobs.group_min_max_job, C.GROUP_MIN_MAX_SQL),
    (jobs.group_standardize_job, C.GROUP_STANDARDIZE_SQL),
    (jobs.time_split_job, C.TIME_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def _weather(spark, temps, hums=None, area="A市-北"):
    base = dt.datetime(2018, 8, 1)
    hums = hums or [None] * len(temps)
    rows = [(area, base + dt.timedelta(hours=i), t, h) for i, (t, h) in enumerate(zip(temps, hums))]
    return spark.createDataFrame(rows, "area string, report_time timestamp_ntz, "
                                       "temperature double, humidity double")


def test_rolling_median_hand_case(spark):
    out = C.rolling_median(_weather(spark, [1.0, 9.0, 2.0, 8.0, 3.0]), attributes=["temperature"])
    assert [r["temperature"] for r in out.orderBy("report_time").collect()] == [5.0, 2.0, 8.0, 3.0, 5.5]


def test_weather_day_vector_hand_case(spark):
    w = _weather(spark, [20.0, 21.0], [60.0, 61.0])
    row = C.weather_day_vector(w, place="area", humidity=True).first()
    assert row["weather_vec"] == [20.0, 21.0, 60.0, 61.0] and row["n"] == 2


def test_weather_window_excludes_bounds(spark):
    rows = [("A市-北", dt.datetime(2018, 1, d, 12), 1.0, 1.0) for d in (1, 2, 3)]
    w = spark.createDataFrame(rows, "area string, report_time timestamp_ntz, temperature double, "
                                    "humidity double")
    got = [r["report_time"].day for r in C.weather_window(w, "2018-01-01", "2018-01-03").collect()]
    assert got == [2]


def test_min_max_constant_group_and_reuse(spark):
    w = _weather(spark, [2.0, 4.0, 6.0], [5.0, 5.0, None])
    scaled, stats = C.group_min_max(w, ["area"])
    rows = scaled.orderBy("report_time").collect()
    assert [r["temperature"] for r in rows] == [0.0, 0.5, 1.0]
    assert [r["humidity"] for r in rows] == [0.0, 0.0, None]
    new = _weather(spark, [8.0])
    again = C.apply_min_max(new, stats, ["area"], ["temperature", "humidity"]).first()
    assert again["temperature"] == 1.5


def test_standardize_uses_stored_then_fits_unseen(spark):
    w = _weather(spark, [1.0, 3.0]).unionByName(_weather(spark, [10.0, 20.0], area="B市-南"))
    stored = spark.createDataFrame([("A市-北", 0.0, 1.0, 0.0, 1.0)],
                                   "area string, temperature_mean double, temperature_std double, "
                                   "humidity_mean double, humidity_std double")
    scaled, _ = C.group_standardize(w, ["area"], stored=stored)
    got = {(r["area"], r["report_time"].hour): r["temperature"] for r in scaled.collect()}
    assert got[("A市-北", 0)] == 1.0 and got[("A市-北", 1)] == 3.0
    assert abs(got[("B市-南", 0)] + 0.7071067811865475) < 1e-12


def test_billing_latest_correction_wins(spark):
    rows = [(1, 100.0, dt.datetime(2018, 2, 2)), (1, 120.0, dt.datetime(2018, 2, 15)),
            (1, 120.0, dt.datetime(2018, 2, 15)), (1, None, dt.datetime(2018, 4, 1)),
            (2, -5.0, dt.datetime(2017, 12, 1)), (2, -5.0, dt.datetime(2018, 12, 3))]
    bills = spark.createDataFrame(rows, "user_id long, kwh_consumption double, "
                                        "created_time timestamp_ntz")
    got = {r["user_id"]: r for r in H.billing_pivot(bills).collect()}
    assert got[1]["issue_1"] == 120.0 and got[1]["issue_2"] is None
    assert got[2]["issue_6"] == -5.0 and got[2]["issue_1"] is None


def test_city_mean_averages_each_attribute_alone(spark):
    # Made-up stations for the test: two in one city, one report missing its temperature.
    t = dt.datetime(2018, 8, 1, 5)
    rows = [("A市-北", t, 10.0, 50.0), ("A市-南", t, None, 70.0),
            ("A市-北", t + dt.timedelta(hours=1), 20.0, 60.0),
            ("A市-南", t + dt.timedelta(hours=1), 30.0, 80.0)]
    w = spark.createDataFrame(rows, "area string, report_time timestamp_ntz, temperature double, "
                                    "humidity double")
    got = {r["report_time"].hour: r for r in C.city_weather_mean(w).collect()}
    # Scaled per city: temperature 10..30, humidity 50..80.
    assert got[5]["temperature"] == 0.0 and abs(got[5]["humidity"] - (0 + 20 / 30) / 2) < 1e-12
    assert abs(got[6]["temperature"] - 0.75) < 1e-12
