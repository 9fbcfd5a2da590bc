"""Array-vector expressions: distances and nearest-centroid lookup.

Centroid sets are model-sized (k curves of 96 values), so the nearest
centroid is found with the centroids inlined as a literal array: a narrow
projection with no join and no shuffle, the same plan MLlib uses when it
broadcasts cluster centres.  The number of centroids is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CENTROIDS = 10_000


def squared_distance_sql(a: str, b: str) -> str:
    """SQL text for the squared Euclidean distance of two equal-length arrays."""
    return (f"aggregate(zip_with({a}, {b}, (x, y) -> (x - y) * (x - y)), "
            f"CAST(0 AS DOUBLE), (s, v) -> s + v)")


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length array columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
                       F.lit(0.0).cast("double"), lambda s, v: s + v)


def collect_centroids(centroids: DataFrame, id_col: str = "group_id",
                      load_col: str = "load") -> list[tuple[int, list[float]]]:
    """Bring a small centroid table to the driver, ordered by id.

    The table must be model-sized; more than ``MAX_CENTROIDS`` rows raise.
    """
    rows = (centroids.select(F.col(id_col).cast("int").alias("id"),
                             F.col(load_col).cast("array<double>").alias("v"))
            .orderBy("id").limit(MAX_CENTROIDS + 1).collect())
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(f"more than {MAX_CENTROIDS} centroids")
    if not rows:
        raise ValueError("no centroids given")
    return [(int(r["id"]), [float(x) for x in r["v"]]) for r in rows]


def centroid_literal(centres: list[tuple[int, list[float]]]) -> Column:
    """Literal ``array<struct<id int, v array<double>>>`` of centroids."""
    return F.array(*[
        F.struct(F.lit(cid).cast("int").alias("id"),
                 F.array(*[F.lit(float(x)) for x in v]).cast("array<double>").alias("v"))
        for cid, v in centres
    ])


def nearest_centroid(points: Column, centres: Column) -> Column:
    """Struct ``(id, d2)``: the nearest centroid and its squared distance.

    ``centres`` is an array of ``struct(id, v)`` in ascending id order; the
    strict comparison keeps the lower id on ties.  A null point gives nulls.
    """
    start = F.struct(F.lit(None).cast("int").alias("id"),
                     F.lit(None).cast("double").alias("d2"))

    def step(acc: Column, c: Column) -> Column:
        return F.when(acc["d2"].isNull() | (c["d2"] < acc["d2"]), c).otherwise(acc)

    def nearest(point: Column) -> Column:
        # Distances come first, as each comparison refers to them twice.
        found = F.transform(centres, lambda c: F.struct(
            c["id"].alias("id"), squared_distance(point, c["v"]).alias("d2")))
        return F.when(point.isNull(), start).otherwise(F.aggregate(found, start, step))

    # As an element, a point is derived once, not again for every centre.
    return F.get(F.transform(F.array(points), nearest), F.lit(0))
