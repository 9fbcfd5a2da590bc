"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.session import new_run_id, work_dir

GROUP_BYTES = 8 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage at a table that survives lost executors.
    """
    path = work_dir(df.sparkSession, "llm", name, new_run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_count(df: DataFrame, per_shuffle: int = 1, per_input: int = 1) -> int:
    """So many buckets per partition of the shuffle, or of the input if that gives more."""
    shuffles = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(per_shuffle * shuffles, per_input * df.rdd.getNumPartitions())


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns whose names an operator is about to add (in any case)."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def with_fields(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """``schema`` with further nullable fields at its end."""
    return T.StructType([*schema.fields, *[T.StructField(n, t, True) for n, t in fields]])


def text_groups(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = GROUP_BYTES) -> Iterator[pa.Table]:
    """Regroup Arrow batches into tables of about ``size`` bytes of text.

    A text longer than that makes a group of its own.
    """
    held, total = [], 0
    for batch in batches:
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0)
        start = 0
        for i, n in enumerate(lengths.to_pylist()):
            if total and total + n > size:
                held.append(batch.slice(start, i - start))
                yield pa.Table.from_batches(held)
                held, total, start = [], 0, i
            total += n
        held.append(batch.slice(start))
    if total or any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def utf8(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null becomes empty."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]
