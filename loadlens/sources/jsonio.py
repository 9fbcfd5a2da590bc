"""JSON export of tables: one record per row, or one object per row keyed by a label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss",
                "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
                "dateFormat": "yyyy-MM-dd", "ignoreNullFields": "false"}


def to_json_rows(df: DataFrame, orient: str = "records", key: str | None = None) -> DataFrame:
    """One ``json`` string per row.

    ``records``: an object of all columns.  ``index``: an object with one
    member, the key column's text, holding the row's other fields; the lines
    together form the keyed export, written row by row so no task ever holds
    the whole table.  Nulls are JSON null, timestamps ``yyyy-MM-dd HH:mm:ss``
    and non-ASCII text is not escaped.
    """
    if orient == "records":
        return df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("json"))
    if orient == "index":
        if key is None:
            raise ValueError("orient 'index' needs a key column")
        rest = [c for c in df.columns if c != key]
        keyed = F.create_map(F.col(key).cast("string"), F.struct(*rest))
        return df.select(F.to_json(keyed, JSON_OPTIONS).alias("json"))
    raise ValueError("orient must be 'records' or 'index'")


def from_json_rows(rows: DataFrame, schema, orient: str = "records",
                   key: str | None = None) -> DataFrame:
    """Parse exported rows back into a table with ``schema`` (a round trip)."""
    if orient == "records":
        return rows.select(F.from_json("json", schema, JSON_OPTIONS).alias("r")).select("r.*")
    rest = [f for f in schema.fields if f.name != key]
    inner = T.StructType(rest)
    parsed = rows.select(F.from_json("json", T.MapType(T.StringType(), inner), JSON_OPTIONS)
                         .alias("m")).select(F.explode("m").alias("k", "v"))
    key_type = schema[key].dataType
    return parsed.select(F.col("k").cast(key_type).alias(key), "v.*").select(*schema.fieldNames())
