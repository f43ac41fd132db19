"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.session import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and return it read back.

    The result has no lineage beyond its files, so a lost executor costs no recomputation
    and every reader sees the same rows.
    """
    path = fresh_folder(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
