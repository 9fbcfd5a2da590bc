"""Example-set snapshots: a built example table stored under a name and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadlens.sources.store import TableStore

PREFIX = "examples/"


def save_examples(df: DataFrame, name: str, store: TableStore | None = None) -> str:
    """Store an example set; a later save of the same name becomes the current one."""
    store = store or TableStore(df.sparkSession)
    return store.write(PREFIX + name, df)


def load_examples(spark, name: str, store: TableStore | None = None) -> DataFrame:
    """The newest stored example set of ``name``, vector element order kept."""
    store = store or TableStore(spark)
    return store.read(PREFIX + name)
