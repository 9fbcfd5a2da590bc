"""Context tables: income tax and weather, and how households attach to them.

Fitted scaling statistics (min and range, or mean and deviation, per key and
column) are small keyed DataFrames that are stored and joined back, so new
rows are scaled exactly as the fitting rows were.  Weather is matched to a
household once per household (district station, else the city average),
never per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.keys import strip_district, trim_space, weather_city, weather_region

# The village name that marks a district's total row in the tax files ("total").
TOTAL_VILLAGE = "合計"
TAX_YEARS = list(range(2012, 2019))
TAX_ATTRIBUTES = ["mean_income"]
WEATHER_ATTRIBUTES = ["temperature", "humidity"]
TAX_COLUMNS = ["returns", "total_income", "mean_income", "median_income", "q1_income",
               "q3_income", "std_income", "cv_income"]


def tax_ingest(raw: DataFrame) -> DataFrame:
    """Stack downloaded tax files: city and year from the file name, names trimmed.

    A file downloaded twice contributes its rows once (exact duplicates are
    dropped); columns missing from older layouts stay null.
    """
    src = F.col("source_file")
    return (raw.dropDuplicates()
            .select(F.substring_index(src, "_", 1).alias("city"),
                    F.regexp_extract(src, r"_(\d+)\.csv$", 1).cast("int").alias("year"),
                    trim_space("district").alias("district"),
                    trim_space("village").alias("village"),
                    F.col("returns").cast("long").alias("returns"),
                    *[F.col(c).cast("double").alias(c) for c in TAX_COLUMNS[1:]]))


def fit_min_max(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key: ``<c>_min`` and ``<c>_range`` over non-null values of each column."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}_min"), (F.max(c) - F.min(c)).alias(f"{c}_range")]
    return df.groupBy(*keys).agg(*aggs)


def apply_min_max(df: DataFrame, stats: DataFrame, keys: list[str], columns: list[str],
                  constant_value: float | None = 0.0) -> DataFrame:
    """``(x - min) / range`` with stored statistics; a zero range gives ``constant_value``."""
    j = df.join(stats, keys, "left")
    out = [F.col(c) for c in df.columns if c not in columns]
    for c in columns:
        rng = F.col(f"{c}_range")
        scaled = F.when(F.col(c).isNull(), None).when(
            rng == 0, F.lit(constant_value)).otherwise((F.col(c) - F.col(f"{c}_min")) / rng)
        out.append(scaled.cast("double").alias(c))
    return j.select(*[o for o in out]).select(*df.columns)


def group_min_max(df: DataFrame, keys: list[str], columns: list[str] = WEATHER_ATTRIBUTES,
                  fit: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Min-max scale columns within groups; returns ``(scaled, stats)``."""
    stats = fit_min_max(fit if fit is not None else df, keys, columns)
    return apply_min_max(df, stats, keys, columns), stats


def fit_standardize(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    return df.groupBy(*keys).agg(*aggs)


def group_standardize(df: DataFrame, keys: list[str], columns: list[str] = WEATHER_ATTRIBUTES,
                      stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Z-score within groups; stored statistics win, unseen keys are fitted on the spot.

    Returns ``(scaled, statistics used)``.  A zero or undefined deviation
    gives null.
    """
    current = fit_standardize(df, keys, columns)
    if stored is not None:
        seen = stored.select(*keys, *[f"{c}_{s}" for c in columns for s in ("mean", "std")])
        stats = seen.unionByName(current.join(seen.select(*keys), keys, "left_anti"))
    else:
        stats = current
    j = df.join(stats, keys, "left")
    out = [F.col(c) for c in df.columns if c not in columns]
    for c in columns:
        sd = F.col(f"{c}_std")
        z = F.when(sd.isNull() | (sd == 0), None).otherwise((F.col(c) - F.col(f"{c}_mean")) / sd)
        out.append(z.cast("double").alias(c))
    return j.select(*out).select(*df.columns), stats


def tax_totals(tax: DataFrame) -> DataFrame:
    """District total rows of an ingested tax table."""
    return tax.where(F.col("village") == TOTAL_VILLAGE)


def tax_vectors(tax: DataFrame, years=TAX_YEARS, attributes=TAX_ATTRIBUTES) -> DataFrame:
    """One vector per (city, district): scaled attributes year by year.

    Each attribute is min-max scaled per city and district over all its
    villages and years; districts lacking a total row for any listed year
    are dropped.  Per district at most ``len(years)`` entries are collected.
    """
    years = sorted(years)
    keys = ["city", "district"]
    stats = fit_min_max(tax, keys, list(attributes))
    totals = apply_min_max(tax_totals(tax).where(F.col("year").isin(years)).select(
        *keys, "year", *attributes), stats, keys, list(attributes))
    per_year = totals.groupBy(*keys, "year").agg(*[F.avg(a).alias(a) for a in attributes])
    vec = (per_year.groupBy(*keys)
           .agg(F.sort_array(F.collect_list(F.struct("year", *attributes))).alias("ys"))
           .where(F.size("ys") == len(years)))
    return vec.select(*keys, F.flatten(F.transform(
        "ys", lambda y: F.array(*[y[a] for a in attributes]))).alias("tax_vec"))


def tax_join(meters: DataFrame, tax: DataFrame, years=TAX_YEARS,
             attributes=TAX_ATTRIBUTES) -> DataFrame:
    """Each meter row with its district's scaled income history (inner join)."""
    vec = tax_vectors(tax, years, attributes)
    m = meters.select("user_id", F.col("location_city").alias("city"),
                      trim_space("location_area").alias("district"))
    return m.join(vec, ["city", "district"], "inner").select(
        "user_id", "city", "district", "tax_vec")


def area_parts(weather: DataFrame, meters: DataFrame) -> DataFrame:
    """Weather areas split into city and region, and meters reduced to the same form."""
    w = (weather.select("area").distinct()
         .select(F.lit("weather").alias("source"), "area",
                 F.lit(None).cast("long").alias("user_id"),
                 weather_city("area").alias("city"), weather_region("area").alias("region")))
    m = meters.select(F.lit("meter").alias("source"), F.col("location_area").alias("area"),
                      F.col("user_id").cast("long"), F.col("location_city").alias("city"),
                      strip_district("location_area").alias("region"))
    return w.unionByName(m)


def weather_window(weather: DataFrame, start: dt.date | str, end: dt.date | str,
                   humidity: bool = False) -> DataFrame:
    """Rows whose date lies strictly between ``start`` and ``end``."""
    lo = F.date_add(F.lit(str(start)).cast("date"), 1).cast("timestamp_ntz")
    hi = F.lit(str(end)).cast("date").cast("timestamp_ntz")
    hum = F.col("humidity") if humidity else F.lit(None).cast("double")
    return (weather.where((F.col("report_time") >= lo) & (F.col("report_time") < hi))
            .select("area", "report_time", "temperature", hum.alias("humidity")))


def _median_of(values: F.Column) -> F.Column:
    s = F.array_sort(values)
    n = F.size(s)
    mid = F.element_at(s, (n / 2).cast("int") + 1)
    lower = F.element_at(s, (n / 2).cast("int"))
    return (F.when(n == 0, None).when(n % 2 == 1, mid)
            .otherwise((lower + mid) / 2)).cast("double")


def rolling_median(weather: DataFrame, width: int = 3,
                   attributes=WEATHER_ATTRIBUTES, key: str = "area") -> DataFrame:
    """Centred rolling median per station, windows shrinking at the ends.

    Each attribute is smoothed over rows ordered by report time (ties by the
    value), using the non-null values among the row and ``(width - 1) / 2``
    rows on either side.  The frame is bounded, so each window holds at most
    ``width`` values.
    """
    h = (width - 1) // 2
    out = weather
    for a in attributes:
        w = Window.partitionBy(key).orderBy("report_time", a).rowsBetween(-h, h)
        out = out.withColumn(a, _median_of(F.collect_list(a).over(w)))
    return out.select(key, "report_time", *attributes)


def city_weather_mean(weather: DataFrame, attributes=WEATHER_ATTRIBUTES) -> DataFrame:
    """Mean of a city's stations at each report time, after min-max scaling per city."""
    with_city = weather.select(weather_city("area").alias("city"), "report_time", *attributes)
    scaled, _ = group_min_max(with_city, ["city"], list(attributes))
    return (scaled.groupBy("city", "report_time")
            .agg(*[F.avg(a).alias(a) for a in attributes]))


def weather_day_vector(rows: DataFrame, place: str = "place", humidity: bool = False) -> DataFrame:
    """One vector per place and date: temperatures by time, then humidities if asked.

    Repeated rows contribute twice and nulls stay as null elements; a day
    has a bounded number of reports, so collecting it is bounded.
    """
    day = rows.select(F.col(place).alias("place"), F.to_date("report_time").alias("date"),
                      F.struct("report_time", "temperature", "humidity").alias("r"))
    g = day.groupBy("place", "date").agg(F.sort_array(F.collect_list("r")).alias("rs"))
    temps = F.transform("rs", lambda r: r["temperature"])
    vec = F.concat(temps, F.transform("rs", lambda r: r["humidity"])) if humidity else temps
    return g.select("place", "date", vec.cast("array<double>").alias("weather_vec"),
                    F.size("rs").cast("int").alias("n"))


def weather_fallback_join(meters: DataFrame, weather: DataFrame) -> DataFrame:
    """Per meter row: its district's station (``district``), else its city (``city``).

    Rows with neither are absent.  Both lookups join on distinct keys, so a
    meter row is never multiplied.
    """
    areas = weather.select("area").distinct().select(
        "area", weather_city("area").alias("w_city"), weather_region("area").alias("w_region"))
    cities = areas.select(F.col("w_city").alias("c_city")).distinct()
    m = meters.select("user_id", F.col("location_city").alias("city"),
                      strip_district("location_area").alias("region"))
    j = (m.join(areas, (m["city"] == areas["w_city"]) & (m["region"] == areas["w_region"]), "left")
         .join(cities, m["city"] == cities["c_city"], "left"))
    level = F.when(F.col("area").isNotNull(), F.lit("district")).when(
        F.col("c_city").isNotNull(), F.lit("city"))
    place = F.when(F.col("area").isNotNull(), F.col("area")).otherwise(F.col("c_city"))
    return (j.select("user_id", level.alias("level"), place.alias("place"))
            .where(F.col("level").isNotNull()))


def time_split(df: DataFrame, as_of: dt.date | str, days: int = 30,
               ts: str = "report_time") -> DataFrame:
    """``split`` = train before ``as_of - days``, test after; the cut day is in neither."""
    cut = F.date_sub(F.lit(str(as_of)).cast("date"), days)
    d = F.to_date(ts)
    split = F.when(d < cut, F.lit("train")).when(d > cut, F.lit("test"))
    return df.withColumn("split", split).where(F.col("split").isNotNull())


# Reference SQL (DuckDB) over the stored tables.
_TRIM = "' ' || chr(9) || chr(10) || chr(13) || chr(12288)"

TAX_INGEST_SQL = f"""
SELECT split_part(source_file, '_', 1) AS city,
       CAST(regexp_extract(source_file, '_(\\d+)\\.csv$', 1) AS INTEGER) AS year,
       trim(district, {_TRIM}) AS district, trim(village, {_TRIM}) AS village,
       returns, total_income, mean_income, median_income, q1_income, q3_income, std_income,
       cv_income
FROM (SELECT DISTINCT * FROM tax_statistics)
"""

TAX_JOIN_SQL = f"""
WITH tax AS ({TAX_INGEST_SQL}),
st AS (
  SELECT city, district, min(mean_income) AS mn, max(mean_income) - min(mean_income) AS rg
  FROM tax WHERE year BETWEEN 2012 AND 2018 GROUP BY city, district
),
tot AS (
  SELECT t.city, t.district, t.year,
         avg(CASE WHEN t.mean_income IS NULL THEN NULL WHEN st.rg = 0 THEN 0.0
                  ELSE (t.mean_income - st.mn) / st.rg END) AS v
  FROM tax t JOIN st ON st.city = t.city AND st.district = t.district
  WHERE t.village = '合計' AND t.year BETWEEN 2012 AND 2018
  GROUP BY t.city, t.district, t.year
),
vec AS (
  SELECT city, district, list(v ORDER BY year) AS tax_vec FROM tot
  GROUP BY city, district HAVING count(*) = 7
)
SELECT m.user_id, v.city, v.district, v.tax_vec
FROM ami_meters m JOIN vec v
  ON v.city = m.location_city AND v.district = trim(m.location_area, {_TRIM})
"""

AREA_PARTS_SQL = f"""
SELECT 'weather' AS source, area, CAST(NULL AS BIGINT) AS user_id,
       split_part(area, '-', 1) AS city,
       CASE WHEN strpos(area, '-') > 0 THEN substr(area, strpos(area, '-') + 1) END AS region
FROM (SELECT DISTINCT area FROM weather_obs)
UNION ALL
SELECT 'meter', location_area, user_id, location_city,
       trim(trim(location_area, {_TRIM}), '區')
FROM ami_meters
"""

WEATHER_WINDOW_SQL = """
SELECT area, report_time, temperature, CAST(NULL AS DOUBLE) AS humidity FROM weather_obs
WHERE CAST(report_time AS DATE) > (SELECT min(CAST(report_time AS DATE)) FROM weather_obs)
  AND CAST(report_time AS DATE) < (SELECT max(CAST(report_time AS DATE)) FROM weather_obs)
"""

ROLLING_MEDIAN_SQL = """
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY report_time, temperature NULLS FIRST) AS rt
  FROM weather_obs
), h AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY report_time, humidity NULLS FIRST) AS rh
  FROM t
)
SELECT a.area, a.report_time,
  (SELECT median(b.temperature) FROM h b WHERE b.area = a.area AND b.rt BETWEEN a.rt - 1 AND a.rt + 1)
    AS temperature,
  (SELECT median(b.humidity) FROM h b WHERE b.area = a.area AND b.rh BETWEEN a.rh - 1 AND a.rh + 1)
    AS humidity
FROM h a
"""

CITY_WEATHER_MEAN_SQL = """
WITH w AS (SELECT split_part(area, '-', 1) AS city, report_time, temperature, humidity
           FROM weather_obs),
st AS (SELECT city, min(temperature) AS tmn, max(temperature) - min(temperature) AS trg,
              min(humidity) AS hmn, max(humidity) - min(humidity) AS hrg FROM w GROUP BY city)
SELECT w.city, w.report_time,
       avg(CASE WHEN temperature IS NULL THEN NULL WHEN trg = 0 THEN 0.0
                ELSE (temperature - tmn) / trg END) AS temperature,
       avg(CASE WHEN humidity IS NULL THEN NULL WHEN hrg = 0 THEN 0.0
                ELSE (humidity - hmn) / hrg END) AS humidity
FROM w JOIN st ON st.city = w.city GROUP BY w.city, w.report_time
"""

WEATHER_DAY_VECTOR_SQL = """
SELECT area AS place, CAST(report_time AS DATE) AS date,
       list(temperature ORDER BY report_time, temperature NULLS FIRST, humidity NULLS FIRST)
         AS weather_vec,
       CAST(count(*) AS INTEGER) AS n
FROM weather_obs GROUP BY area, CAST(report_time AS DATE)
"""

WEATHER_FALLBACK_JOIN_SQL = f"""
WITH areas AS (
  SELECT DISTINCT area, split_part(area, '-', 1) AS w_city,
         CASE WHEN strpos(area, '-') > 0 THEN substr(area, strpos(area, '-') + 1) END AS w_region
  FROM weather_obs
), m AS (
  SELECT user_id, location_city AS city, trim(trim(location_area, {_TRIM}), '區') AS region
  FROM ami_meters
)
SELECT m.user_id,
       CASE WHEN a.area IS NOT NULL THEN 'district' ELSE 'city' END AS level,
       coalesce(a.area, c.w_city) AS place
FROM m
LEFT JOIN areas a ON a.w_city = m.city AND a.w_region = m.region
LEFT JOIN (SELECT DISTINCT w_city FROM areas) c ON c.w_city = m.city
WHERE a.area IS NOT NULL OR c.w_city IS NOT NULL
"""

GROUP_MIN_MAX_SQL = """
WITH st AS (SELECT area, min(temperature) AS tmn, max(temperature) - min(temperature) AS trg,
                   min(humidity) AS hmn, max(humidity) - min(humidity) AS hrg
            FROM weather_obs GROUP BY area)
SELECT w.area, w.report_time,
       CASE WHEN temperature IS NULL THEN NULL WHEN trg = 0 THEN 0.0
            ELSE (temperature - tmn) / trg END AS temperature,
       CASE WHEN humidity IS NULL THEN NULL WHEN hrg = 0 THEN 0.0
            ELSE (humidity - hmn) / hrg END AS humidity
FROM weather_obs w JOIN st ON st.area = w.area
"""

GROUP_STANDARDIZE_SQL = """
WITH st AS (SELECT area, avg(temperature) AS tm, stddev_samp(temperature) AS ts,
                   avg(humidity) AS hm, stddev_samp(humidity) AS hs
            FROM weather_obs GROUP BY area)
SELECT w.area, w.report_time,
       CASE WHEN ts IS NULL OR ts = 0 THEN NULL ELSE (temperature - tm) / ts END AS temperature,
       CASE WHEN hs IS NULL OR hs = 0 THEN NULL ELSE (humidity - hm) / hs END AS humidity
FROM weather_obs w JOIN st ON st.area = w.area
"""

TIME_SPLIT_SQL = """
SELECT area, report_time,
       CASE WHEN CAST(report_time AS DATE) < c.cut THEN 'train' ELSE 'test' END AS split
FROM weather_obs,
     (SELECT CAST(max(CAST(report_time AS DATE)) + 1 - 30 AS DATE) AS cut FROM weather_obs) c
WHERE CAST(report_time AS DATE) <> c.cut
"""
