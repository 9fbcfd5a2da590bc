"""Household tables: bills, survey uploads, joins and geocoding.

Bills are reduced per user in a single aggregation (``max_by`` per billing
period, partially aggregated before the shuffle) rather than a two-step
group-then-pivot, and the household table is a chain of inner equi-joins on
``user_id`` that Catalyst and AQE plan as broadcast or sort-merge joins
from the sizes they see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.keys import trim_space
from loadlens.sources.tables import APPLIANCE_COLUMNS, CUSTOMER_COLUMNS, range_scan

# Billing: two-month periods counted from December 2017 (period 0); six per year.
BILL_BASE_YEAR = 2018
PERIODS = list(range(1, 7))
# Survey column groups by name prefix.
SURVEY_PREFIXES = {"location": "location", "num": "num", "issue": "issue"}
ID = "user_id"


def billing_period(ts: str | F.Column = "created_time") -> F.Column:
    """Two-month period index: ``((year - 2018) * 12 + month) div 2``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(((F.year(c) - F.lit(BILL_BASE_YEAR)) * 12 + F.month(c)) / 2).cast("int")


def billing_pivot(bills: DataFrame, periods=PERIODS) -> DataFrame:
    """One row per user with ``issue_p`` = kWh of the latest bill in period ``p``.

    A corrected re-issue (later ``created_time``) replaces the first bill;
    identical repeats count once; a null amount on the latest bill stays null.
    """
    b = (bills.select(ID, "kwh_consumption", "created_time",
                      billing_period("created_time").alias("period"))
         .where(F.col("period").isin(list(periods))))
    aggs = [F.max_by(F.col("kwh_consumption"),
                     F.when(F.col("period") == p, F.struct("created_time", "kwh_consumption")))
            .alias(f"issue_{p}") for p in periods]
    return b.groupBy(ID).agg(*aggs)


def bill_range_scan(bills: DataFrame, start: dt.date | str | None = None,
                    end: dt.date | str | None = None) -> DataFrame:
    """Bills whose creation date lies in ``[start, end]``; a missing bound is open."""
    return range_scan(bills, "created_time", start, end)


def household_join(meters: DataFrame, customers: DataFrame | None = None,
                   appliances: DataFrame | None = None, bills: DataFrame | None = None,
                   customer: bool = True, appliance: bool = True, billing: bool = True,
                   periods=PERIODS) -> DataFrame:
    """Meters inner-joined on user_id with each enabled part; repeated keys multiply."""
    out = meters.select(ID, "location_city", "location_area")
    cols = [ID, "location_city", "location_area"]
    if customer and customers is not None:
        part = customers.select(ID, *[c for c, _ in CUSTOMER_COLUMNS])
        out = out.join(part, ID, "inner")
        cols += [c for c, _ in CUSTOMER_COLUMNS]
    if appliance and appliances is not None:
        part = appliances.select(ID, *[c for c, _ in APPLIANCE_COLUMNS])
        out = out.join(part, ID, "inner")
        cols += [c for c, _ in APPLIANCE_COLUMNS]
    if billing and bills is not None:
        out = out.join(billing_pivot(bills, periods), ID, "inner")
        cols += [f"issue_{p}" for p in periods]
    return out.select(*cols)


def household_download(meters: DataFrame, customers: DataFrame, appliances: DataFrame,
                       bills: DataFrame, start: dt.date | str = "2018-01-01",
                       end: dt.date | str = "2018-12-31", periods=PERIODS) -> DataFrame:
    """The households table with bills read from an inclusive date range only."""
    return household_join(meters, customers, appliances, bill_range_scan(bills, start, end),
                          periods=periods)


def _prefix_groups(columns: list[str], prefixes: dict[str, str], id_col: str = ID,
                   rest: str | None = "rest") -> dict[str, list[str]]:
    groups: dict[str, list[str]] = {g: [] for g in prefixes}
    if rest:
        groups[rest] = []
    for c in columns:
        if c == id_col:
            continue
        for g, p in prefixes.items():
            if c.startswith(p):
                groups[g].append(c)
                break
        else:
            if rest:
                groups[rest].append(c)
    return groups


def split_by_prefix(wide: DataFrame, prefixes: dict[str, str] | None = None,
                    id_col: str = ID, rest: str | None = "rest") -> DataFrame:
    """One row per input row and column group: ``(group, id, values map)``.

    Columns go to the first group whose prefix they start with; the rest
    (except the id) to ``rest``.  Values are rendered as text, nulls kept.
    """
    groups = _prefix_groups(wide.columns, prefixes or SURVEY_PREFIXES, id_col, rest)
    entries = []
    for g, cols in groups.items():
        kv = [x for c in cols for x in (F.lit(c), F.col(c).cast("string"))]
        m = F.create_map(*kv) if kv else F.create_map().cast("map<string,string>")
        entries.append(F.struct(F.lit(g).alias("group"), m.alias("values")))
    return (wide.select(F.col(id_col).cast("long").alias(id_col),
                        F.explode(F.array(*entries)).alias("e"))
            .select(F.col("e.group").alias("group"), id_col, F.col("e.values").alias("values")))


def survey_parts(survey: DataFrame, periods=PERIODS) -> dict[str, DataFrame]:
    """Split the wide survey into meters, customers, appliances and bills.

    Bills are one row per survey row and ``issue_i``, created at midnight of
    the first day of month ``2i`` of 2018; nothing is deduplicated.
    """
    groups = _prefix_groups(survey.columns, SURVEY_PREFIXES)
    meters = survey.select(ID, *groups["location"])
    appliances = survey.select(ID, *groups["num"])
    customers = survey.select(ID, *groups["rest"])
    issues = [c for c in groups["issue"] if c.split("_")[-1].isdigit()]
    bills = (survey.select(ID, F.explode(F.array(*[
        F.struct(F.lit(int(c.split("_")[-1])).alias("i"), F.col(c).cast("double").alias("kwh"))
        for c in issues])).alias("b"))
        .select(ID, F.col("b.kwh").alias("kwh_consumption"),
                F.make_timestamp_ntz(F.lit(BILL_BASE_YEAR), F.col("b.i") * 2, F.lit(1),
                                     F.lit(0), F.lit(0), F.lit(0)).alias("created_time")))
    return {"meters": meters, "customers": customers, "appliances": appliances, "bills": bills}


def drop_features(df: DataFrame, names: list[str]) -> DataFrame:
    """Remove the named columns (unknown names are ignored), keeping column order."""
    return df.drop(*[n for n in names if n in df.columns])


def feature_names(df: DataFrame, id_col: str = ID) -> list[str]:
    """The feature columns of a table: every column but the id."""
    return [c for c in df.columns if c != id_col]


def geocode_lookup(meters: DataFrame, centres: DataFrame) -> DataFrame:
    """District centre of each meter; null and ``ambiguous`` when the name is shared.

    The centre table is reduced to one row per district name first, so the
    join never multiplies meter rows.
    """
    per = (centres.groupBy("district")
           .agg(F.count(F.lit(1)).alias("n"), F.first("latitude").alias("lat"),
                F.first("longitude").alias("lon")))
    m = meters.select(ID, "location_area", trim_space("location_area").alias("_d"))
    j = m.join(per, m["_d"] == per["district"], "left")
    one = F.col("n") == 1
    return j.select(ID, "location_area",
                    F.when(one, F.col("lat")).alias("latitude"),
                    F.when(one, F.col("lon")).alias("longitude"),
                    F.coalesce(F.col("n") > 1, F.lit(False)).alias("ambiguous"))


# Reference SQL (DuckDB) over the stored tables.
BILLING_PIVOT_SQL = """
WITH b AS (
  SELECT user_id, kwh_consumption, created_time,
         ((year(created_time) - 2018) * 12 + month(created_time)) // 2 AS period
  FROM power_bills
), latest AS (
  SELECT user_id, period, arg_max(kwh_consumption, (created_time, kwh_consumption)) AS kwh
  FROM b WHERE period BETWEEN 1 AND 6 GROUP BY user_id, period
)
SELECT user_id,
       max(kwh) FILTER (WHERE period = 1) AS issue_1, max(kwh) FILTER (WHERE period = 2) AS issue_2,
       max(kwh) FILTER (WHERE period = 3) AS issue_3, max(kwh) FILTER (WHERE period = 4) AS issue_4,
       max(kwh) FILTER (WHERE period = 5) AS issue_5, max(kwh) FILTER (WHERE period = 6) AS issue_6
FROM latest GROUP BY user_id
"""

_HOUSEHOLD_SELECT = """
SELECT m.user_id, m.location_city, m.location_area,
       c.residents, c.members_under_18, c.members_over_65, c.working_members, c.floor_area,
       c.house_age, c.dwelling_type,
       a.num_ac, a.num_fridge, a.num_tv, a.num_washer, a.num_water_heater, a.num_computer,
       a.num_dehumidifier,
       p.issue_1, p.issue_2, p.issue_3, p.issue_4, p.issue_5, p.issue_6
FROM ami_meters m
JOIN customer_profiles c ON c.user_id = m.user_id
JOIN appliance_counts a ON a.user_id = m.user_id
JOIN bill_pivot p ON p.user_id = m.user_id
"""

HOUSEHOLD_JOIN_SQL = "WITH bill_pivot AS (" + BILLING_PIVOT_SQL + ")" + _HOUSEHOLD_SELECT

HOUSEHOLD_DOWNLOAD_SQL = ("WITH bill_pivot AS ("
                          + BILLING_PIVOT_SQL.replace(
                              "FROM power_bills",
                              "FROM power_bills WHERE CAST(created_time AS DATE) "
                              "BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'")
                          + ")" + _HOUSEHOLD_SELECT)

BILL_RANGE_SCAN_SQL = """
SELECT user_id, kwh_consumption, created_time FROM power_bills
WHERE CAST(created_time AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
"""

SURVEY_UPLOAD_SQL = """
SELECT user_id, kwh AS kwh_consumption, make_timestamp(2018, 2 * i, 1, 0, 0, 0) AS created_time
FROM (
  SELECT user_id, issue_1 AS kwh, 1 AS i FROM household_survey UNION ALL
  SELECT user_id, issue_2, 2 FROM household_survey UNION ALL
  SELECT user_id, issue_3, 3 FROM household_survey UNION ALL
  SELECT user_id, issue_4, 4 FROM household_survey UNION ALL
  SELECT user_id, issue_5, 5 FROM household_survey UNION ALL
  SELECT user_id, issue_6, 6 FROM household_survey)
"""

GEOCODE_LOOKUP_SQL = """
WITH per AS (
  SELECT district, count(*) AS n, min(latitude) AS lat, min(longitude) AS lon
  FROM district_centres GROUP BY district
)
SELECT m.user_id, m.location_area,
       CASE WHEN p.n = 1 THEN p.lat END AS latitude,
       CASE WHEN p.n = 1 THEN p.lon END AS longitude,
       coalesce(p.n > 1, false) AS ambiguous
FROM ami_meters m
LEFT JOIN per p ON p.district = trim(m.location_area, ' ' || chr(9) || chr(10) || chr(13) || chr(12288))
"""

DROP_FEATURES_SQL = """
SELECT user_id, location_city, location_area FROM household_survey
"""
