"""DuckDB comparison helpers for the tests."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["meter_readings", "ami_meters", "customer_profiles", "appliance_counts",
          "power_bills", "household_survey", "tax_statistics", "weather_obs",
          "district_centres", "dataset_catalog", "model_catalog", "evaluation_records"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str):
    """The Spark result and the SQL result hold the same rows (as multisets)."""
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
