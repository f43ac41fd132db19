"""Session settings and shared storage folders.

Jobs that store tables or keep progress write under a shared folder that every
executor can reach, named by the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# shuffle sizes at runtime, splits skewed join partitions, and UTC keeps
# timestamp arithmetic free of daylight-saving jumps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "salesmart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for stored tables and job progress.

    It is ``spark.checkpoint.dir``.  A session on one machine may leave that unset and
    then uses its SQL warehouse folder; on a cluster a missing setting is an error,
    since a folder that only one machine sees would lose stored tables.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for one job, named by ``parts``."""
    return "/".join([shared_folder(spark), "salesmart", *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under the shared folder."""
    return job_folder(spark, *parts, uuid.uuid4().hex)
