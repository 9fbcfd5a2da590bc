"""Day profiles maintained incrementally from a stream of readings.

Readings arrive as files in a landing folder, in any order and in any
number of micro-batches, including late and re-sent readings.  Each
micro-batch is handled by ``foreachBatch``:

1. its usable readings are reduced to slot partials ``(user, date, slot,
   sum of units, count)`` and appended to a partials table, one folder per date;
2. the user-days it touches are recomputed from *all* partials of those days,
   of which only the folders of their dates are read
   (sums and counts are additive, so a late reading simply joins its day,
   however late it is) with exactly the batch rules of
   :func:`loadlens.operators.profiles.load_profiles`;
3. the recomputed rows, or a tombstone for a day that is no longer clean,
   are appended to a day-versions table tagged with the batch id.

The current day profiles are the newest version of each user-day.  Progress
lives in the stream checkpoint; every batch writes under its own batch id
and readers take one committed attempt per batch, so a batch replayed after
a failure neither loses nor doubles anything.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadlens.operators import profiles as P
from loadlens.sources.store import _fs_and_path
from loadlens.sources.tables import SCHEMAS

BATCH_PREFIX = "batch="
ATTEMPT_PREFIX = "attempt="
UPTO_PREFIX = "upto="


def _committed_batches(spark: SparkSession, table_dir: str, up_to: int | None = None,
                       after: int = -1) -> list[str]:
    """One committed attempt folder per batch (the first by name), oldest batch first."""
    fs, jpath, jvm = _fs_and_path(spark, table_dir)
    if not fs.exists(jpath):
        return []
    out = []
    batches = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(BATCH_PREFIX):
            batches.append((int(name[len(BATCH_PREFIX):]), st.getPath()))
    for b, path in sorted(batches):
        if b <= after or (up_to is not None and b > up_to):
            continue
        attempts = sorted(
            a.getPath().getName() for a in fs.listStatus(path)
            if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if attempts:
            out.append(f"{table_dir}/{BATCH_PREFIX}{b}/{attempts[0]}")
    return out


def _latest_compaction(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """The newest committed compaction ``(upto batch, path)``, if any."""
    fs, jpath, jvm = _fs_and_path(spark, table_dir)
    if not fs.exists(jpath):
        return None
    found = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith(UPTO_PREFIX)):
            continue
        attempts = sorted(
            a.getPath().getName() for a in fs.listStatus(st.getPath())
            if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if attempts:
            found.append((int(name[len(UPTO_PREFIX):]), f"{table_dir}/{name}/{attempts[0]}"))
    return max(found) if found else None


def _sources(spark: SparkSession, state_dir: str, table: str, up_to: int | None = None
             ) -> list[str]:
    """Paths to read for a table: its newest compaction, then the batches after it."""
    base = _latest_compaction(spark, f"{state_dir}/compacted_{table}")
    if base is None:
        return _committed_batches(spark, f"{state_dir}/{table}", up_to)
    upto, path = base
    return [path] + _committed_batches(spark, f"{state_dir}/{table}", up_to, after=upto)


def _batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/{BATCH_PREFIX}{batch_id}/{ATTEMPT_PREFIX}{uuid.uuid4().hex}"


def _write_by_date(partials: DataFrame, path: str) -> None:
    """One folder per date, so that a later batch reads only the dates it touches."""
    (partials.hint("rebalance", "date")  # few files a date, and a big date split over tasks
     .write.mode("errorifexists").partitionBy("date").parquet(path))


PARTIAL_SCHEMA = "user_id long, date date, slot int, su long, n long"
DAY_SCHEMA = ("user_id long, date date, batch long, clean boolean, day_key string, "
              "load array<double>, max_load double, min_load double, total_load double")


def _read_partials(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Partials of the given folders; a filter on ``date`` leaves all other dates' files unread."""
    roots: dict[str, list[str]] = {}
    for path in paths:
        roots.setdefault(path.rsplit("/", 2)[0], []).append(path)
    parts = [spark.read.schema(PARTIAL_SCHEMA).option("basePath", root).parquet(*found)
             .select("user_id", "date", "slot", "su", "n") for root, found in roots.items()]
    return reduce(DataFrame.unionByName, parts)


def slot_partials(readings: DataFrame, slot_minutes: int = P.SLOT_MINUTES) -> DataFrame:
    """Additive slot sums of the usable readings of one batch."""
    return P.slot_sums(P.slot_parts(P.usable_readings(readings), slot_minutes))


def recompute_days(partials: DataFrame, keys: DataFrame, batch_id: int,
                   slot_minutes: int = P.SLOT_MINUTES) -> DataFrame:
    """Current rows of the touched user-days from all their partials."""
    tasks = P.day_tasks(partials)
    touched = partials.repartition(tasks, "user_id", "date").join(keys, ["user_id", "date"], "left_semi")
    days = P.day_curves(touched, slot_minutes, tasks)
    days = days.withColumn("missing", F.expr("size(filter(cents, x -> x IS NULL))").cast("int"))
    # a day that is no longer clean has no curve
    days = days.withColumn("cents", F.when(P.drop_stage(P.MAX_MISSING).isNull(), F.expr(P.FILL_SQL)))
    clean = F.col("load").isNotNull()
    return P.profiles_from_days(days, slot_minutes).select(
        "user_id", "date", clean.alias("clean"), F.when(clean, F.col("day_key")).alias("day_key"), "load",
        "max_load", "min_load", "total_load", F.lit(batch_id).cast("long").alias("batch"))


def process_batch(batch: DataFrame, batch_id: int, state_dir: str,
                  slot_minutes: int = P.SLOT_MINUTES) -> None:
    """Append one micro-batch's slot partials and the recomputed versions of its days."""
    spark = batch.sparkSession
    partial_dir, day_dir = f"{state_dir}/partials", f"{state_dir}/day_versions"
    _write_by_date(slot_partials(batch, slot_minutes), _batch_path(partial_dir, batch_id))
    paths = _sources(spark, state_dir, "partials", up_to=batch_id)
    own = _committed_batches(spark, partial_dir, up_to=batch_id, after=batch_id - 1)
    if not own:
        return
    partials = _read_partials(spark, paths)
    mine = _read_partials(spark, own)
    keys = mine.select("user_id", "date").distinct()
    dates = [r[0] for r in keys.select("date").distinct().collect()]
    partials = partials.where(F.col("date").isin(dates))
    (recompute_days(partials, keys, batch_id, slot_minutes)
     .write.mode("errorifexists").parquet(_batch_path(day_dir, batch_id)))


def start(spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int = 1,
          available_now: bool = True, slot_minutes: int = P.SLOT_MINUTES) -> StreamingQuery:
    """Start the incremental day-profile stream over a landing folder of reading files."""
    stream = (spark.readStream.schema(SCHEMAS["meter_readings"])
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_dir))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, state_dir, slot_minutes))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def current_day_profiles(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest version of every user-day, tombstones removed."""
    paths = _sources(spark, state_dir, "day_versions")
    if not paths:
        return spark.createDataFrame([], DAY_SCHEMA).select(
            "day_key", "user_id", "date", "load", "max_load", "min_load", "total_load")
    versions = spark.read.schema(DAY_SCHEMA).parquet(*paths)
    latest = (versions.repartition(P.day_tasks(versions), "user_id", "date").groupBy("user_id", "date")
              .agg(F.max_by(F.struct("clean", "day_key", "load", "max_load", "min_load",
                                     "total_load"), F.col("batch")).alias("v")))
    return (latest.where(F.col("v.clean"))
            .select("v.day_key", "user_id", "date", "v.load", "v.max_load", "v.min_load",
                    "v.total_load"))


def compact(spark: SparkSession, state_dir: str) -> int | None:
    """Fold all committed batches into one compaction of partials and of day versions.

    Later batches and readers start from the newest compaction instead of
    every batch since the start; nothing is deleted.  Run it between stream
    runs.  Returns the last batch folded in, or None when there is nothing.
    """
    days = _committed_batches(spark, f"{state_dir}/day_versions")
    if not days:
        return None
    upto = int(days[-1].split(BATCH_PREFIX)[1].split("/")[0])
    partials = _read_partials(spark, _sources(spark, state_dir, "partials", up_to=upto))
    folded = (partials.groupBy("user_id", "date", "slot")
              .agg(F.sum("su").alias("su"), F.sum("n").alias("n")))
    versions = spark.read.schema(DAY_SCHEMA).parquet(*_sources(spark, state_dir, "day_versions"))
    latest = (versions.groupBy("user_id", "date")
              .agg(F.max_by(F.struct(*[c for c in versions.columns if c not in ("user_id", "date")]),
                            F.col("batch")).alias("v"))
              .select("user_id", "date", "v.*").select(*versions.columns))
    stamp = f"{UPTO_PREFIX}{upto}/{ATTEMPT_PREFIX}{uuid.uuid4().hex}"
    _write_by_date(folded, f"{state_dir}/compacted_partials/{stamp}")
    latest.write.mode("errorifexists").parquet(f"{state_dir}/compacted_day_versions/{stamp}")
    return upto
