"""How usage groups of households change between two segmentations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.vectors import collect_centroids

DRIFT = "user_id long, weekdays int, changed int, share double"


def pair_groups(before: DataFrame, after: DataFrame) -> list[tuple[int, int]]:
    """One-to-one pairs of groups with the smallest sum of distances between their centres.

    If one side has more groups, those left over have no partner.
    """
    first, second = collect_centroids(before), collect_centroids(after)
    swapped = len(first) > len(second)
    if swapped:
        first, second = second, first
    best = {frozenset(): (0.0, [])}  # partners taken so far -> cheapest way to take them
    for g, centre in first:
        longer = {}
        for taken, (cost, pairs) in best.items():
            for h, other in second:
                if h in taken:
                    continue
                way = (cost + math.dist(centre, other), [*pairs, (g, h)])
                key = taken | {h}
                if key not in longer or way < longer[key]:
                    longer[key] = way
        best = longer
    pairs = min(best.values())[1]
    return [(h, g) for g, h in pairs] if swapped else pairs


def group_drift(before: DataFrame, after: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """Per household: weekdays with a group on both sides, and how many changed to a group that isn't the pair."""
    partner = before.sparkSession.createDataFrame(pairs, "group_id int, partner int")
    both = (before.select("user_id", "week_id", "group_id")
            .join(after.select("user_id", "week_id", F.col("group_id").alias("later")), ["user_id", "week_id"])
            .join(partner, "group_id", "left"))
    changed = F.count_if(~F.col("later").eqNullSafe(F.col("partner")))
    return both.groupBy("user_id").agg(
        F.count("*").cast("int").alias("weekdays"), changed.cast("int").alias("changed"),
        (changed / F.count("*")).alias("share"))
