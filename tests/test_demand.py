"""District demand and cooling response on hand-made days, and exact quantiles against numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
from loadlens.operators.demand import cooling_response, district_demand

DAY = dt.date(2018, 8, 1)
DAYS = "user_id long, date date, load array<double>, max_load double, total_load double"


def test_district_demand_sums_meters_once(spark):
    days = spark.createDataFrame([(1, DAY, [1.1, 5.0], 5.0, 0.0), (2, DAY, [4.2, 0.1], 4.2, 0.0),
                                  (3, DAY, [0.0, 0.0], 0.0, 0.0), (9, DAY, [9.0, 9.0], 9.0, 0.0)], DAYS)
    meters = spark.createDataFrame([(1, "台北 ", "東區"), (1, "臺北", " 東"), (2, "臺北", "東 區　"), (3, None, "")],
                                   "user_id long, location_city string, location_area string")
    got = {(r.city, r.district): tuple(r)[3:] for r in district_demand(days, meters).collect()}
    assert got == {("臺北", "東"): (2, [5.3, 5.1], 5.3, 0, 2.6, 530 / 920), (None, None): (1, [0.0, 0.0], 0.0, 0, 0.0, None)}


def test_cooling_response_follows_a_line(spark):
    days = spark.createDataFrame([(u, DAY + dt.timedelta(i), [], 0.0, (100.0 + 7 * i) if u == 1 else 5.0)
                                  for u in (1, 2) for i in range(4)], DAYS)
    meters = spark.createDataFrame([(1, "A", "x區"), (1, "A", "x區"), (2, "A", "y區"), (3, "B", "x區")],
                                   "user_id long, location_city string, location_area string")
    at = lambda i, h: dt.datetime(2018, 8, 1 + i, h)
    weather = [("A-x", at(i, h), 20.0 + i + d, 50.0) for i in range(4) for h, d in ((1, -1), (2, 0), (3, 9))]
    weather += [weather[0], ("A-x", at(0, 5), None, 1.0), ("A-x", at(0, 6), float("nan"), 1.0)]
    w = spark.createDataFrame(weather, "area string, report_time timestamp_ntz, temperature double, humidity double")
    got = {r.user_id: (r.place, r.days, r.wh_per_degree and round(r.wh_per_degree, 9), r.r and round(r.r, 9))
           for r in cooling_response(days, meters, w).collect()}
    assert got == {1: ("A-x", 4, 7.0, 1.0), 2: ("A", 4, 0.0, None)}
