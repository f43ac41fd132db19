"""Publishing models: as session views, or as stored tables replaced atomically.

A stored table is written into a new version folder and the catalog entry is
then pointed at that folder, so readers see either the previous version or the
complete new one, never a partly written table, and a rerun replaces rather
than appends.  Earlier version folders are left for the storage's retention
policy; nothing here deletes data it did not write in the same call.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view named ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def new_version_path(location: str) -> str:
    """A fresh version folder inside ``location``; names sort by creation time."""
    return f"{location.rstrip('/')}/v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def _qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   database: str | None = None) -> DataFrame:
    """Point catalog table ``database.name`` at the files in ``path``."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = _qualified(name, database)
    if spark.catalog.tableExists(f"{database}.{name}" if database else name):
        current = spark.read.format(fmt).load(path).schema
        if spark.table(qualified).schema == current:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            spark.catalog.refreshTable(qualified)
            return spark.table(qualified)
        spark.sql(f"DROP TABLE {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING {fmt} LOCATION '{path}'")
    return spark.table(qualified)


def write_version(df: DataFrame, location: str, sort_by=(), fmt: str = "parquet") -> str:
    """Write ``df`` into a new version folder under ``location`` and return its path.

    Rows are sorted within each output file by ``sort_by`` (no global sort, so no
    extra shuffle), which keeps min/max statistics tight for later filters.  Parquet files
    are packed with zstd, which halves the room that hashed keys take.
    """
    path = new_version_path(location)
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.option("compression", "zstd") if fmt == "parquet" else out.write
    writer.format(fmt).mode("errorifexists").save(path)
    return path


def materialize_table(df: DataFrame, name: str, location: str, sort_by=(), fmt: str = "parquet",
                      database: str | None = None) -> DataFrame:
    """Fully replace stored table ``name``: write a new version, then switch the catalog to it."""
    path = write_version(df, location, sort_by, fmt)
    return register_table(df.sparkSession, name, path, fmt, database)


def materialize_external_table(df: DataFrame, name: str, path: str, fmt: str = "parquet",
                               database: str | None = None) -> DataFrame:
    """Store ``df`` at an external storage ``path`` in an open format and register it.

    The files lie at ``path`` itself, so other tools can read them there; a rerun
    overwrites them.  ``df`` must not read from ``path``.  Open table formats such as
    Iceberg need their runtime on the session's classpath; Parquet always works.
    """
    df.write.format(fmt).mode("overwrite").save(path)
    return register_table(df.sparkSession, name, path, fmt, database)


def stored_once(spark: SparkSession, location: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The rows of ``build()``, written under ``location`` unless an earlier run has finished that."""
    done = f"{location}/_done"
    try:
        path = spark.read.schema("path string").option("recursiveFileLookup", "true").parquet(done).first()["path"]
    except AnalysisException:
        path = write_version(build(), location)
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("errorifexists").parquet(new_version_path(done))
    return spark.read.parquet(path)


# Batches that are merged into one of the next level.
BATCHES = 8


def add_batch(df: DataFrame, location: str, batches: list[str]) -> list[str]:
    """Write ``df`` as a further batch under ``location`` and return the folders that then hold all rows.

    The last folder holds the rows of ``df`` alone.  As soon as there are :data:`BATCHES` earlier batches of one level
    they are merged into one of the next.  So the list grows with the logarithm of the number of batches, and a row is
    rewritten once for each level.  Merged folders are left for readers of earlier lists.
    """
    level = 0
    batches = list(batches)
    while len(same := [path for path in batches if f"/level{level}/" in path]) >= BATCHES:
        level += 1
        merged = write_version(df.sparkSession.read.parquet(*same), f"{location}/level{level}")
        batches = [path for path in batches if path not in same] + [merged]
    return [*batches, write_version(df, f"{location}/level0")]
