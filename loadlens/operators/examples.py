"""Labelled examples: households, their group per weekday, tax and weather context.

An example is one household on one weather date whose ISO weekday has a
group; its label is that group.  The household fan-out to dates is a join
of each household's single chosen weather place with that place's day
vectors, so weather is computed once per place and date, not per household.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.keys import iso_weekday
from loadlens.operators.prepare import random_split

VECTORS = ["user_vec", "tax_vec", "weather_vec"]


def top_users_per_group(groups: DataFrame, n: int = 2) -> DataFrame:
    """Per group, the ``n`` users with the most weekdays in it (ties: smaller user_id).

    ``row_number() <= n`` lets Spark insert a partial per-partition limit
    before the shuffle, so a large group never moves all its users.
    """
    counts = groups.groupBy("group_id", "user_id").agg(F.count(F.lit(1)).alias("weekdays"))
    w = Window.partitionBy("group_id").orderBy(F.col("weekdays").desc(), F.col("user_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(F.col("group_id").cast("int").alias("group_id"),
                    F.col("user_id").cast("long").alias("user_id"),
                    F.col("weekdays").cast("long").alias("weekdays"),
                    F.col("rank").cast("int").alias("rank")))


def user_holdout(meters: DataFrame, test_users: DataFrame) -> DataFrame:
    """``split`` per meter row: 'test' for listed users, else 'train'.

    The join strategy is left to Spark, which measures the list's size.
    """
    flagged = test_users.select("user_id").distinct().withColumn("_test", F.lit(True))
    return (meters.join(flagged, "user_id", "left")
            .withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")))
            .drop("_test"))


def labelled_users(meters: DataFrame, groups: DataFrame) -> DataFrame:
    """Meter rows whose user has a weekday group (a semi join: never multiplied)."""
    return meters.join(groups.select("user_id"), "user_id", "left_semi")


def weekday_label_join(groups: DataFrame, places: DataFrame, day_vectors: DataFrame) -> DataFrame:
    """One example per row of ``places`` and weather date of its place whose weekday has a group.

    Further columns of ``places``, such as a household's features, are kept.  The
    dates come last, so that no join has to sort a row for each of them.
    """
    extra = [c for c in places.columns if c not in ("user_id", "place", "level")]
    g = groups.select("user_id", F.col("week_id").cast("int").alias("week_id"),
                      F.col("group_id").cast("int").alias("label"))
    days = day_vectors.select("place", "date", "weather_vec", iso_weekday("date").alias("week_id"))
    return (places.select("user_id", "place", *extra).join(g, "user_id").join(days, ["place", "week_id"])
            .select(F.col("user_id").cast("long").alias("user_id"), "date", "week_id", "label",
                    "weather_vec", *extra))


def common_lengths(examples: DataFrame, vectors=VECTORS) -> dict[str, int]:
    """Most common length of each vector column (ties to the longer), one pass."""
    entries = F.explode(F.array(*[F.struct(F.lit(v).alias("v"), F.size(v).alias("n"))
                                  for v in vectors]))
    counts = (examples.select(entries.alias("e")).groupBy("e.v", "e.n")
              .agg(F.count(F.lit(1)).alias("c")).collect())
    best: dict[str, tuple[int, int]] = {}
    for r in counts:
        key = (r["c"], r["n"])
        if r["v"] not in best or key > best[r["v"]]:
            best[r["v"]] = key
    return {v: best[v][1] for v in vectors if v in best}


def valid_examples(examples: DataFrame, lengths: dict[str, int] | None = None,
                   vectors=VECTORS) -> DataFrame:
    """Rows whose vectors all have their required length and hold no null or NaN."""
    req = lengths or common_lengths(examples, vectors)
    cond = F.lit(True)
    for v in vectors:
        cond = cond & (F.size(v) == F.lit(req.get(v, -1))) & F.forall(
            v, lambda x: x.isNotNull() & ~F.isnan(x))
    return examples.where(cond)


def class_subset(examples: DataFrame, group: int, split: bool = False,
                 fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Examples of one group; with ``split`` a seeded 90/10 split, else split is null."""
    sub = examples.where(F.col("label") == group)
    if split:
        return random_split(sub.drop("split") if "split" in sub.columns else sub,
                            ["user_id", "date"], fraction, seed)
    return sub.withColumn("split", F.lit(None).cast("string"))


def assemble_features(examples: DataFrame, concat: bool = True, vectors=VECTORS) -> DataFrame:
    """``features`` = the vectors concatenated in order, or null with the vectors kept."""
    if concat:
        return examples.withColumn("features", F.concat(*[F.col(v) for v in vectors]))
    return examples.withColumn("features", F.lit(None).cast("array<double>"))


def binary_label(examples: DataFrame, group: int, label: str = "label") -> DataFrame:
    """``target`` = 1 for the group, else 0 (a null label gives 0)."""
    return examples.withColumn(
        "target", F.coalesce((F.col(label) == F.lit(group)).cast("int"), F.lit(0)))
