"""Experiment catalogs: models, datasets and evaluation logs as versioned tables.

Registration is insert-if-absent by key, first write wins: new records are
reduced to the first per key, anti-joined with the stored keys and given
ids above every stored id.  The catalog after a write is a new version of
the table, so earlier versions remain readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Model types keyed by name and target group; all others are keyed by name alone.
GROUPED_TYPES = ["dnn", "autoencoder"]
MODEL_COLUMNS = ["model_id", "name", "model_type", "group_id", "created_at"]


def latest_model(catalog: DataFrame) -> DataFrame:
    """Newest row per model name (latest created_at, ties to the larger model_id)."""
    best = F.max_by(F.struct("model_id", "model_type", "path", "created_at"),
                    F.struct("created_at", "model_id"))
    return (catalog.groupBy("name").agg(best.alias("m"))
            .select("name", "m.model_id", "m.model_type", "m.path", "m.created_at"))


def catalog_query(models: DataFrame, evaluations: DataFrame, model_id: int | None = None,
                  name: str | None = None) -> DataFrame:
    """Models passing the filters, left-joined to their evaluations, times to the minute."""
    m = models
    if model_id is not None:
        m = m.where(F.col("model_id") == F.lit(model_id))
    if name is not None:
        m = m.where(F.col("name") == F.lit(name))
    e = evaluations.select("model_id", "f1", "accuracy")
    return (m.select("model_id", "name", "model_type", "group_id", "created_at")
            .join(e, "model_id", "left")
            .select("model_id", "name", "model_type", "group_id",
                    F.date_format("created_at", "yyyy-MM-dd HH:mm").alias("created"),
                    "f1", "accuracy"))


def _listing(rows: DataFrame, key: str, value: int | None) -> DataFrame:
    """Rows with ``created`` to the minute in place of created_at, for one key or all."""
    rows = rows if value is None else rows.where(F.col(key) == value)
    return rows.withColumn("created", F.date_format("created_at", "yyyy-MM-dd HH:mm")).drop("created_at")


def dataset_listing(datasets: DataFrame, dataset_id: int | None = None) -> DataFrame:
    """Registered example sets with their period."""
    return _listing(datasets.drop("state_path"), "dataset_id", dataset_id)


def evaluation_listing(evaluations: DataFrame, model_id: int | None = None) -> DataFrame:
    """Logged test scores, also of models that no longer exist."""
    return _listing(evaluations, "model_id", model_id)


def model_key(type_col: str = "model_type") -> F.Column:
    """Registration key: name, plus the group for grouped model types."""
    grouped = F.col(type_col).isin(GROUPED_TYPES)
    return F.concat_ws("\u0001", F.col("name"),
                       F.when(grouped, F.coalesce(F.col("group_id").cast("string"), F.lit(""))))


def register_models(catalog: DataFrame, new: DataFrame, order: str = "seq") -> DataFrame:
    """The catalog after inserting new records whose key is not taken.

    ``new`` carries ``name, model_type, group_id, created_at`` and an
    ``order`` column; among new records with one key the first wins.  Other
    columns of the catalog are taken over where ``new`` has them, else null.
    """
    stored_keys = catalog.select(model_key().alias("_k")).distinct()
    firsts = (new.withColumn("_k", model_key())
              .groupBy("_k").agg(F.min_by(F.struct(*new.columns), F.col(order)).alias("r"))
              .select("_k", "r.*"))
    fresh = firsts.join(stored_keys, "_k", "left_anti")
    top = catalog.agg(F.coalesce(F.max("model_id"), F.lit(0))).first()[0]
    w = Window.orderBy(order, "_k")
    inserted = fresh.withColumn("model_id", F.lit(top) + F.row_number().over(w))
    return catalog.unionByName(inserted.select(*[
        (F.col(f.name) if f.name in inserted.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in catalog.schema.fields]))


def register_datasets(catalog: DataFrame, new: DataFrame, order: str = "seq") -> DataFrame:
    """The dataset catalog after inserting new records whose name is not taken."""
    firsts = (new.groupBy("name").agg(F.min_by(F.struct(*new.columns), F.col(order)).alias("r"))
              .select("r.*"))
    fresh = firsts.join(catalog.select("name").distinct(), "name", "left_anti")
    top = catalog.agg(F.coalesce(F.max("dataset_id"), F.lit(0))).first()[0]
    w = Window.orderBy(order, "name")
    inserted = fresh.withColumn("dataset_id", (F.lit(top) + F.row_number().over(w)).cast("long"))
    return catalog.unionByName(inserted.select(*catalog.columns))


def evaluation_log(log: DataFrame, catalog: DataFrame, scores: DataFrame) -> DataFrame:
    """The log after appending scores with ids of the newest model of that name and group."""
    newest = (catalog.groupBy("name", "group_id")
              .agg(F.max_by(F.struct("model_id", "dataset_id"),
                            F.struct("created_at", "model_id")).alias("m"))
              .select("name", "group_id", "m.model_id", "m.dataset_id"))
    j = scores.join(newest, (scores["name"] == newest["name"])
                    & scores["group_id"].eqNullSafe(newest["group_id"]), "left")
    appended = j.select(F.col("model_id").cast("long"), scores["name"],
                        scores["group_id"].cast("int").alias("group_id"),
                        F.col("f1").cast("double"), F.col("accuracy").cast("double"),
                        F.col("dataset_id").cast("long"),
                        F.col("created_at").cast("timestamp_ntz"))
    return log.select(*log.columns).unionByName(appended)


# Reference SQL (DuckDB) over the stored tables.
LATEST_MODEL_SQL = """
SELECT name, arg_max(model_id, (created_at, model_id)) AS model_id,
       arg_max(model_type, (created_at, model_id)) AS model_type,
       arg_max(path, (created_at, model_id)) AS path, max(created_at) AS created_at
FROM model_catalog GROUP BY name
"""

CATALOG_QUERY_SQL = """
SELECT m.model_id, m.name, m.model_type, m.group_id, strftime(m.created_at, '%Y-%m-%d %H:%M') AS created,
       e.f1, e.accuracy
FROM model_catalog m LEFT JOIN evaluation_records e ON e.model_id = m.model_id
"""


def save_state(store, name: str, state: DataFrame) -> int:
    """Store a fitted state table as the next version of ``state/<name>``; returns the version."""
    versions = store.versions(f"state/{name}")
    version = (versions[-1] + 1) if versions else 1
    store.write(f"state/{name}", state, version=version)
    return version


def load_state(store, name: str) -> tuple[DataFrame, int]:
    """The newest stored version of a fitted state and its version number."""
    versions = store.versions(f"state/{name}")
    if not versions:
        raise FileNotFoundError(f"no stored state {name!r}")
    return store.read(f"state/{name}", version=versions[-1]), versions[-1]
