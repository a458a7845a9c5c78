"""Results that later steps read more than once, written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.sources.stages import fresh_path

# Largest table, in bytes, that is sent whole to every task; larger ones are joined by a shuffle.
SMALL_TABLE_BYTES = 64 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df`, computed once and read from a new folder of the shared storage.

    This also cuts the lineage: a lost executor costs its running tasks, not these rows.
    """
    path = fresh_path(df.sparkSession, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    """`df` marked for broadcast where its measured size allows that, otherwise as it is."""
    return F.broadcast(df) if rows * row_bytes <= SMALL_TABLE_BYTES else df
