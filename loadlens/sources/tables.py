"""Declared schemas of the stored tables and a typed Parquet reader.

Every domain table is read with its declared schema, so a file that drifts
fails loudly instead of being silently re-inferred.  Timestamps are wall
clock (TIMESTAMP_NTZ): a day always has 96 quarter hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_COLUMNS = [("residents", I), ("members_under_18", I), ("members_over_65", I),
                    ("working_members", I), ("floor_area", D), ("house_age", I),
                    ("dwelling_type", S)]
APPLIANCE_COLUMNS = [("num_ac", I), ("num_fridge", I), ("num_tv", I), ("num_washer", I),
                     ("num_water_heater", I), ("num_computer", I), ("num_dehumidifier", I)]
ISSUE_COLUMNS = [(f"issue_{i}", D) for i in range(1, 7)]

SCHEMAS: dict[str, T.StructType] = {
    "meter_readings": _schema(("user_id", L), ("channel_id", I), ("report_time", TS),
                              ("w", D), ("ingested_at", TS)),
    "ami_meters": _schema(("user_id", L), ("location_city", S), ("location_area", S)),
    "customer_profiles": _schema(("user_id", L), *CUSTOMER_COLUMNS),
    "appliance_counts": _schema(("user_id", L), *APPLIANCE_COLUMNS),
    "power_bills": _schema(("user_id", L), ("kwh_consumption", D), ("created_time", TS)),
    "household_survey": _schema(("user_id", L), ("location_city", S), ("location_area", S),
                                *CUSTOMER_COLUMNS, *APPLIANCE_COLUMNS, *ISSUE_COLUMNS),
    "tax_statistics": _schema(("source_file", S), ("district", S), ("village", S),
                              ("returns", L), ("total_income", D), ("mean_income", D),
                              ("median_income", D), ("q1_income", D), ("q3_income", D),
                              ("std_income", D), ("cv_income", D)),
    "weather_obs": _schema(("area", S), ("report_time", TS), ("temperature", D),
                           ("humidity", D)),
    "district_centres": _schema(("district", S), ("latitude", D), ("longitude", D)),
    "dataset_catalog": _schema(("dataset_id", L), ("name", S), ("start_time", DT),
                               ("end_time", DT), ("state_path", S), ("created_at", TS)),
    "model_catalog": _schema(("model_id", L), ("name", S), ("model_type", S), ("group_id", I),
                             ("description", S), ("layers", I), ("threshold_mse", D),
                             ("accuracy", D), ("params", L), ("steps", L), ("dataset_id", L),
                             ("path", S), ("created_at", TS), ("created_by", S)),
    "evaluation_records": _schema(("model_id", L), ("name", S), ("group_id", I), ("f1", D),
                                  ("accuracy", D), ("dataset_id", L), ("created_at", TS)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def range_scan(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Rows whose ``column`` date lies in ``[start, end]``; either bound may be None.

    The predicate is on the column itself where possible so that Parquet
    row-group statistics prune the scan.
    """
    from pyspark.sql import functions as F
    c = F.col(column)
    if start is not None:
        df = df.where(c >= F.to_timestamp_ntz(F.lit(str(start))))
    if end is not None:
        df = df.where(c < F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp_ntz"))
    return df
