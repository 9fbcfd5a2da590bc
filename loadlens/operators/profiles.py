"""Meter readings to clean daily load curves.

The chain is: type and validate readings, keep usable ones, average them
into fixed slots of the day, pivot each household-day into one ordered
array, drop days that cannot be repaired, fill isolated gaps from their
neighbours, and summarise each day by peak, base load and energy.

Curves are carried as ``array<long>`` of hundredths of a watt (see
:mod:`loadlens.functions.rounding`) and converted to ``array<double>``
watts on output, so every rounding is exact and independent of partition
order.  Readings are brought together by household and day before their slots
are averaged, so a task holds whole days of a few households, in whatever order
the readings are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.keys import day_key
from loadlens.functions.rounding import UNITS_PER_CENT, half_even_div, watts_to_units

# Cleaning defaults: main circuit, fault limit in W, slot length, missing slots allowed.
MAIN_CHANNEL = 0
WATT_LIMIT = 10_000.0
SLOT_MINUTES = 15
MAX_MISSING = 2
# Neighbouring slots that are summed in one row.
SLOTS_PER_ROW = 4
# Tasks that build day curves, for each task that reads.
TASKS_PER_READER = 8

STAGES = ["sparse", "edge", "gap"]


def n_slots(slot_minutes: int) -> int:
    if (24 * 60) % slot_minutes:
        raise ValueError("slot_minutes must divide a day")
    return 24 * 60 // slot_minutes


def nan_to_null(col: str) -> F.Column:
    """A double column with NaN turned into SQL NULL."""
    return F.when(F.isnan(F.col(col)), F.lit(None).cast("double")).otherwise(F.col(col))


def normalize_readings(readings: DataFrame, channel: int = MAIN_CHANNEL,
                       limit: float = WATT_LIMIT) -> DataFrame:
    """Type every reading and give the reason it is unusable (null if usable).

    Reasons, first that applies: ``channel`` (not the main circuit),
    ``null`` (missing or NaN watts), ``negative``, ``over_limit`` (a fault
    value above ``limit``).  One output row per input row.
    """
    w = nan_to_null("w")
    reason = (F.when(F.col("channel_id") != F.lit(channel), F.lit("channel"))
              .when(w.isNull(), F.lit("null"))
              .when(w < 0, F.lit("negative"))
              .when(w > F.lit(float(limit)), F.lit("over_limit")))
    return readings.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("channel_id").cast("int").alias("channel_id"),
        F.col("report_time").cast("timestamp_ntz").alias("report_time"),
        w.alias("w"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        reason.alias("reason"),
    )


def usable_readings(readings: DataFrame, channel: int = MAIN_CHANNEL,
                    limit: float = WATT_LIMIT) -> DataFrame:
    """Readings of the main circuit with ``0 <= w <= limit``; repeats are kept.

    The predicates are plain comparisons so Parquet can prune row groups.
    """
    w = F.col("w")
    return readings.where((F.col("channel_id") == F.lit(channel)) & w.isNotNull()
                          & ~F.isnan(w) & (w >= 0) & (w <= F.lit(float(limit))))


def slot_parts(usable: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Each reading as a part of its slot: user, date, slot, units ``su`` and count ``n``.

    ``slot = minute of day div slot_minutes``.
    """
    ts = F.col("report_time")
    return usable.select("user_id", F.to_date(ts).alias("date"),
                         ((F.hour(ts) * 60 + F.minute(ts)) / F.lit(slot_minutes)).cast("int").alias("slot"),
                         watts_to_units("w").alias("su"), F.lit(1).cast("long").alias("n"))


def day_tasks(stored: DataFrame) -> int:
    """How many tasks bring the days of stored readings together.

    It follows the size of what is read, so that the days of one task take the same
    memory however many readings there are.
    """
    return TASKS_PER_READER * max(stored.rdd.getNumPartitions(), 1)


def slot_rows(parts: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sums of the parts of every slot, neighbouring slots side by side in one row.

    Slot ``row * SLOTS_PER_ROW + i`` has the sum ``su_i`` and the count ``n_i``, null
    without parts.  A row of its own for each slot would take several times the memory,
    as most slots have a single reading.  The parts of a day are brought together first:
    sums begun where the readings are stored would be about as many as the readings
    themselves when these aren't in order of household and time.  ``tasks`` share the
    days (default: :func:`day_tasks` of the parts).
    """
    place = F.coalesce(F.col("slot") % SLOTS_PER_ROW, F.lit(0))
    return (parts.repartition(tasks or day_tasks(parts), "user_id", "date")
            .groupBy("user_id", "date", F.floor(F.col("slot") / SLOTS_PER_ROW).cast("int").alias("row"))
            .agg(*[F.sum(F.when(place == i, F.col(c))).alias(f"{c}_{i}")
                   for c in ("su", "n") for i in range(SLOTS_PER_ROW)]))


def slot_sums(parts: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sum ``su`` and count ``n`` per user, date and slot that has parts."""
    slots = F.array(*[F.struct((F.col("row") * SLOTS_PER_ROW + i).alias("slot"), F.col(f"su_{i}").alias("su"),
                               F.col(f"n_{i}").alias("n")) for i in range(SLOTS_PER_ROW)])
    return slot_rows(parts, tasks).select("user_id", "date", F.inline(slots)).where("n > 0")


def mean_cents(su: str = "su", n: str = "n") -> F.Column:
    """Mean watts of a slot as exact hundredths, rounded half to even."""
    return F.expr(half_even_div(su, f"{n} * {UNITS_PER_CENT}"))


def resample_slots(readings: DataFrame, slot_minutes: int = SLOT_MINUTES,
                   channel: int = MAIN_CHANNEL, limit: float = WATT_LIMIT) -> DataFrame:
    """Mean watts (2 places, half-even) and reading count per user, date and slot."""
    s = slot_sums(slot_parts(usable_readings(readings, channel, limit), slot_minutes))
    return s.select("user_id", "date", "slot", (mean_cents() / 100.0).alias("w"), "n")


def day_curves(parts: DataFrame, slot_minutes: int = SLOT_MINUTES, tasks: int | None = None) -> DataFrame:
    """One row per user-day with its slot means in order (``cents``), null where absent.

    The array is built by the aggregate itself (one ``max`` per slot), so it is a
    plain column downstream: the cleaning predicates that Catalyst pushes below
    later projections refer to it instead of re-deriving it for every element they
    inspect.  The rows of a day already lie together (see :func:`slot_rows`), so no
    task holds a half-built curve of another task's day.
    """
    means = slot_rows(parts, tasks).select("user_id", "date", "row", *[
        mean_cents(f"su_{i}", f"n_{i}").alias(f"cents_{i}") for i in range(SLOTS_PER_ROW)])
    return means.groupBy("user_id", "date").agg(F.array(*[
        F.max(F.when(F.col("row") == s // SLOTS_PER_ROW, F.col(f"cents_{s % SLOTS_PER_ROW}")))
        for s in range(n_slots(slot_minutes))]).alias("cents"))


def _with_missing(curves: DataFrame) -> DataFrame:
    return curves.withColumn(
        "missing", F.expr("size(filter(cents, x -> x IS NULL))").cast("int"))


def drop_stage(max_missing: int = MAX_MISSING) -> F.Column:
    """The first cleaning stage a day fails, or null for a day that is kept.

    ``sparse``: more than ``max_missing`` missing slots; ``edge``: the first
    or last slot missing; ``gap``: two adjacent missing slots.
    """
    adjacent = F.expr("exists(sequence(0, size(cents) - 2), "
                      "i -> get(cents, i) IS NULL AND get(cents, i + 1) IS NULL)")
    first_last = F.expr("get(cents, 0) IS NULL OR get(cents, size(cents) - 1) IS NULL")
    return (F.when(F.col("missing") > F.lit(max_missing), F.lit("sparse"))
            .when(first_last, F.lit("edge"))
            .when(adjacent, F.lit("gap")))


FILL_SQL = ("transform(cents, (x, i) -> coalesce(x, "
            + half_even_div("get(cents, i - 1) + get(cents, i + 1)", "2") + "))")


def observed_days(readings: DataFrame, slot_minutes: int = SLOT_MINUTES,
                  channel: int = MAIN_CHANNEL, limit: float = WATT_LIMIT,
                  max_missing: int = MAX_MISSING, tasks: int | None = None) -> DataFrame:
    """Every user-day with a usable reading, its raw curve, missing count and drop stage."""
    parts = slot_parts(usable_readings(readings, channel, limit), slot_minutes)
    return (_with_missing(day_curves(parts, slot_minutes, tasks))
            .withColumn("drop_stage", drop_stage(max_missing)))


def fill_gaps(days: DataFrame) -> DataFrame:
    """Kept days with each isolated missing slot set to its neighbours' half-even mean."""
    return (days.where(F.col("drop_stage").isNull())
            .withColumn("cents", F.expr(FILL_SQL))
            .withColumn("filled", F.col("missing")))


def _watts(col: str) -> F.Column:
    return F.transform(F.col(col), lambda x: x / F.lit(100.0))


def day_stats(slot_minutes: int = SLOT_MINUTES) -> list[F.Column]:
    """max_load, min_load (W) and total_load (Wh, half-even) of a clean ``cents`` curve."""
    total = ("aggregate(cents, CAST(0 AS BIGINT), (s, x) -> s + x, t -> "  # the sum is taken once
             + half_even_div(f"t * {slot_minutes}", "60") + ")")
    return [(F.array_max("cents") / 100.0).alias("max_load"),
            (F.array_min("cents") / 100.0).alias("min_load"),
            (F.expr(total) / 100.0).alias("total_load")]


def clean_days(readings: DataFrame, slot_minutes: int = SLOT_MINUTES,
               channel: int = MAIN_CHANNEL, limit: float = WATT_LIMIT,
               max_missing: int = MAX_MISSING) -> DataFrame:
    """Clean, gap-filled days with the curve still in exact ``cents``."""
    return fill_gaps(observed_days(readings, slot_minutes, channel, limit, max_missing))


def profiles_from_days(days: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """The day_profiles shape from clean ``cents`` days."""
    return days.select(
        day_key("user_id", "date").alias("day_key"),
        F.col("user_id").cast("long").alias("user_id"),
        "date",
        _watts("cents").alias("load"),
        *day_stats(slot_minutes))


def load_profiles(readings: DataFrame, slot_minutes: int = SLOT_MINUTES,
                  channel: int = MAIN_CHANNEL, limit: float = WATT_LIMIT,
                  max_missing: int = MAX_MISSING) -> DataFrame:
    """Raw readings to one clean load curve per household-day.

    Columns: day_key, user_id, date, load (slot watts), max_load, min_load,
    total_load (Wh).
    """
    return profiles_from_days(
        clean_days(readings, slot_minutes, channel, limit, max_missing), slot_minutes)


def day_pivot(readings: DataFrame, slot_minutes: int = SLOT_MINUTES,
              channel: int = MAIN_CHANNEL, limit: float = WATT_LIMIT) -> DataFrame:
    """Observed user-days before cleaning: ordered slot means, null where absent."""
    days = _with_missing(day_curves(
        slot_parts(usable_readings(readings, channel, limit), slot_minutes), slot_minutes))
    return days.select(day_key("user_id", "date").alias("day_key"), "user_id", "date",
                       _watts("cents").alias("load"), "missing")


def gap_fill(readings: DataFrame, slot_minutes: int = SLOT_MINUTES,
             channel: int = MAIN_CHANNEL, limit: float = WATT_LIMIT,
             max_missing: int = MAX_MISSING) -> DataFrame:
    """Repaired days: filled curve and the number of slots filled."""
    days = clean_days(readings, slot_minutes, channel, limit, max_missing)
    return days.select("user_id", "date", _watts("cents").alias("load"),
                       F.col("filled").cast("int").alias("filled"))


def daily_load_stats(readings: DataFrame, slot_minutes: int = SLOT_MINUTES,
                     channel: int = MAIN_CHANNEL, limit: float = WATT_LIMIT,
                     max_missing: int = MAX_MISSING) -> DataFrame:
    """Peak, base load and energy of each clean day."""
    days = clean_days(readings, slot_minutes, channel, limit, max_missing)
    return days.select("user_id", "date", *day_stats(slot_minutes))


def hourly_load(readings: DataFrame, slot_minutes: int = SLOT_MINUTES,
                channel: int = MAIN_CHANNEL, limit: float = WATT_LIMIT,
                max_missing: int = MAX_MISSING) -> DataFrame:
    """Mean watts of each hour of each clean day (half-even, 2 places)."""
    if 60 % slot_minutes:
        raise ValueError("hourly means need slots that divide an hour")
    per_hour = 60 // slot_minutes
    days = clean_days(readings, slot_minutes, channel, limit, max_missing)
    hours = F.expr(
        f"transform(sequence(0, 23), h -> aggregate(slice(cents, h * {per_hour} + 1, {per_hour}), "
        "CAST(0 AS BIGINT), (s, x) -> s + x, t -> " + half_even_div("t", str(per_hour)) + "))")
    return (days.select("user_id", "date", F.posexplode(hours).alias("hour", "c"))
            .select("user_id", "date", F.col("hour").cast("int").alias("hour"),
                    (F.col("c") / 100.0).alias("w")))


def stage_counts() -> list[F.Column]:
    """Observed days that enter each cleaning stage, and those that pass the last.

    A day dropped at stage k entered stages 0..k and left stages 0..k-1.
    """
    idx = F.coalesce(*[F.when(F.col("drop_stage") == s, F.lit(i)) for i, s in enumerate(STAGES)],
                     F.lit(len(STAGES)))
    return [F.count_if(idx >= i).alias(f"in_{i}") for i in range(len(STAGES) + 1)]


def retention_table(counts: DataFrame) -> DataFrame:
    """Days entering and leaving each cleaning stage, in stage order, from one row of :func:`stage_counts`."""
    rows = [F.struct(F.lit(s).alias("stage"), F.lit(i).alias("pos"),
                     F.col(f"in_{i}").alias("days_in"), F.col(f"in_{i + 1}").alias("days_kept"))
            for i, s in enumerate(STAGES)]
    return (counts.select(F.explode(F.array(*rows)).alias("r"))
            .select("r.stage", "r.pos", "r.days_in", "r.days_kept")
            .select("stage",
                    F.col("days_in").cast("long").alias("days_in"),
                    F.col("days_kept").cast("long").alias("days_kept"),
                    F.try_divide(F.col("days_kept").cast("double"), F.col("days_in"))
                    .alias("share"), "pos")
            .orderBy("pos").drop("pos"))


def retention_funnel(readings: DataFrame, slot_minutes: int = SLOT_MINUTES,
                     channel: int = MAIN_CHANNEL, limit: float = WATT_LIMIT,
                     max_missing: int = MAX_MISSING) -> DataFrame:
    """How many observed household-days each cleaning stage keeps."""
    days = observed_days(readings, slot_minutes, channel, limit, max_missing)
    return retention_table(days.agg(*stage_counts()))


def load_factor(profiles: DataFrame) -> DataFrame:
    """Per clean day: load factor (mean / peak watts) and the hour the peak starts.

    The mean of a day is its energy over 24 hours; the peak hour is that of
    the first slot holding the peak.  A day with a zero peak has no factor.
    """
    slots_per_hour = F.size("load") / 24
    first_peak = F.array_position("load", F.col("max_load")) - 1
    return profiles.select(
        "user_id", "date",
        F.try_divide(F.col("total_load") / 24.0, F.col("max_load")).alias("load_factor"),
        (first_peak / slots_per_hour).cast("int").alias("peak_hour"))


# Reference SQL (DuckDB) over the stored tables, used by the tests as an
# independent statement of the profile queries.  Integer hundredths and
# explicit half-even arithmetic mirror the exact rounding rule.
PROFILE_DAYS_SQL = """
WITH usable AS (
  SELECT user_id, CAST(report_time AS DATE) AS date,
         (extract(hour FROM report_time) * 60 + extract(minute FROM report_time)) // 15 AS slot,
         CAST(round(w * 10000) AS BIGINT) AS u
  FROM meter_readings
  WHERE channel_id = 0 AND w IS NOT NULL AND NOT isnan(w) AND w >= 0 AND w <= 10000
),
slots AS (
  SELECT user_id, date, slot, count(*) AS n, sum(u) AS su
  FROM usable GROUP BY user_id, date, slot
),
slot_cents AS (
  SELECT user_id, date, slot, n,
         CAST(su // (n * 100) + CASE WHEN 2 * (su % (n * 100)) > n * 100 THEN 1
                                     WHEN 2 * (su % (n * 100)) = n * 100 THEN (su // (n * 100)) % 2
                                     ELSE 0 END AS BIGINT) AS cents
  FROM slots
),
grid AS (
  SELECT d.user_id, d.date, g.slot, s.cents
  FROM (SELECT DISTINCT user_id, date FROM slot_cents) d
  CROSS JOIN (SELECT range AS slot FROM range(96)) g
  LEFT JOIN slot_cents s ON s.user_id = d.user_id AND s.date = d.date AND s.slot = g.slot
),
marked AS (
  SELECT *,
         count(*) FILTER (WHERE cents IS NULL) OVER (PARTITION BY user_id, date) AS missing,
         lag(cents) OVER (PARTITION BY user_id, date ORDER BY slot) AS prev,
         lead(cents) OVER (PARTITION BY user_id, date ORDER BY slot) AS next
  FROM grid
),
days AS (
  SELECT user_id, date, max(missing) AS missing,
         CASE WHEN max(missing) > 2 THEN 'sparse'
              WHEN bool_or(cents IS NULL AND slot IN (0, 95)) THEN 'edge'
              WHEN bool_or(cents IS NULL AND next IS NULL AND slot < 95) THEN 'gap'
         END AS drop_stage
  FROM marked GROUP BY user_id, date
),
clean AS (
  SELECT m.user_id, m.date, m.slot, d.missing,
         coalesce(m.cents, (m.prev + m.next) // 2
                  + CASE WHEN (m.prev + m.next) % 2 = 1 THEN ((m.prev + m.next) // 2) % 2 ELSE 0 END) AS c
  FROM marked m JOIN days d ON d.user_id = m.user_id AND d.date = m.date
  WHERE d.drop_stage IS NULL
)
"""

PROFILES_CTE = PROFILE_DAYS_SQL + """
, profiles AS (
  SELECT CAST(user_id AS VARCHAR) || '_' || strftime(date, '%Y%m%d') AS day_key,
         user_id, date,
         list(CAST(c AS DOUBLE) / 100 ORDER BY slot) AS load,
         CAST(max(c) AS DOUBLE) / 100 AS max_load,
         CAST(min(c) AS DOUBLE) / 100 AS min_load,
         CAST((sum(c) * 15) // 60 + CASE WHEN 2 * ((sum(c) * 15) % 60) > 60 THEN 1
                                        WHEN 2 * ((sum(c) * 15) % 60) = 60 THEN ((sum(c) * 15) // 60) % 2
                                        ELSE 0 END AS DOUBLE) / 100 AS total_load
  FROM clean GROUP BY user_id, date
)
"""

LOAD_PROFILES_SQL = PROFILES_CTE + """
SELECT day_key, user_id, date, load, max_load, min_load, total_load FROM profiles
"""

DAILY_LOAD_STATS_SQL = PROFILE_DAYS_SQL + """
SELECT user_id, date,
       CAST(max(c) AS DOUBLE) / 100 AS max_load,
       CAST(min(c) AS DOUBLE) / 100 AS min_load,
       CAST((sum(c) * 15) // 60 + CASE WHEN 2 * ((sum(c) * 15) % 60) > 60 THEN 1
                                      WHEN 2 * ((sum(c) * 15) % 60) = 60 THEN ((sum(c) * 15) // 60) % 2
                                      ELSE 0 END AS DOUBLE) / 100 AS total_load
FROM clean GROUP BY user_id, date
"""

GAP_FILL_SQL = PROFILE_DAYS_SQL + """
SELECT user_id, date, list(CAST(c AS DOUBLE) / 100 ORDER BY slot) AS load,
       CAST(max(missing) AS INTEGER) AS filled
FROM clean GROUP BY user_id, date
"""

HOURLY_LOAD_SQL = PROFILE_DAYS_SQL + """
SELECT user_id, date, CAST(slot // 4 AS INTEGER) AS hour,
       CAST(sum(c) // 4 + CASE WHEN 2 * (sum(c) % 4) > 4 THEN 1
                               WHEN 2 * (sum(c) % 4) = 4 THEN (sum(c) // 4) % 2
                               ELSE 0 END AS DOUBLE) / 100 AS w
FROM clean GROUP BY user_id, date, slot // 4
"""

DAY_PIVOT_SQL = PROFILE_DAYS_SQL + """
SELECT CAST(user_id AS VARCHAR) || '_' || strftime(date, '%Y%m%d') AS day_key,
       user_id, date, list(CAST(cents AS DOUBLE) / 100 ORDER BY slot) AS load,
       CAST(max(missing) AS INTEGER) AS missing
FROM marked GROUP BY user_id, date
"""

RESAMPLE_SLOTS_SQL = PROFILE_DAYS_SQL + """
SELECT user_id, date, CAST(slot AS INTEGER) AS slot, CAST(cents AS DOUBLE) / 100 AS w,
       CAST(n AS BIGINT) AS n
FROM slot_cents
"""

RETENTION_FUNNEL_SQL = PROFILE_DAYS_SQL + """
, k AS (
  SELECT CASE drop_stage WHEN 'sparse' THEN 0 WHEN 'edge' THEN 1 WHEN 'gap' THEN 2 ELSE 3 END AS k
  FROM days
),
c AS (
  SELECT count(*) FILTER (WHERE k >= 0) AS c0, count(*) FILTER (WHERE k >= 1) AS c1,
         count(*) FILTER (WHERE k >= 2) AS c2, count(*) FILTER (WHERE k >= 3) AS c3
  FROM k
)
SELECT stage, CAST(days_in AS BIGINT) AS days_in, CAST(days_kept AS BIGINT) AS days_kept,
       CASE WHEN days_in = 0 THEN NULL ELSE CAST(days_kept AS DOUBLE) / days_in END AS share
FROM (SELECT 'sparse' AS stage, c0 AS days_in, c1 AS days_kept FROM c
      UNION ALL SELECT 'edge', c1, c2 FROM c
      UNION ALL SELECT 'gap', c2, c3 FROM c)
"""

NORMALIZE_READINGS_SQL = """
SELECT user_id, channel_id, report_time,
       CASE WHEN isnan(w) THEN NULL ELSE w END AS w,
       ingested_at,
       CASE WHEN channel_id <> 0 THEN 'channel'
            WHEN w IS NULL OR isnan(w) THEN 'null'
            WHEN w < 0 THEN 'negative'
            WHEN w > 10000 THEN 'over_limit' END AS reason
FROM meter_readings
"""

LOAD_FACTOR_SQL = PROFILES_CTE + """
SELECT user_id, date,
       CASE WHEN max_load = 0 THEN NULL ELSE total_load / 24.0 / max_load END AS load_factor,
       CAST((list_position(load, max_load) - 1) // 4 AS INTEGER) AS peak_hour
FROM profiles
"""
