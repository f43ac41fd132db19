"""The whole batch build as one resumable Spark job.

Sources are read with their declared schemas and tested; then every model is
built in lineage order: staging models and the two intermediate joins are
published as views, the rest are written as stored tables.  Each model's tests
run right after it is built and before it is published, so a table whose own
error-level test fails is never exposed.  A model is skipped when an
error-level test (after severity overrides) failed on it or on anything
upstream of it.

Progress is recorded per node (source or model) as a one-file record in the
run folder.  Rerunning with the same folder reuses finished nodes, re-points
their tables at the stored versions, and continues at the first unfinished
model, so an interrupted build finishes as if never stopped and a second run
changes nothing.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import quality
from salesmart.operators.intermediate import ORDER_ITEM_COLUMNS, PLACED_LINE_COLUMNS, complete_lines
from salesmart.plans.data_tests import DATA_TESTS, failure_counts, grade
from salesmart.plans.models import MODEL_SPECS, SPEC_BY_NAME, Models, upstream_closure
from salesmart.sources import sinks
from salesmart.sources.scan import Sources, read_sources
from salesmart.sources.schemas import SOURCE_SCHEMAS

STATUS_COLUMNS = ("layer", "model_name", "status", "row_count")
PROGRESS_SCHEMA = ("node string, layer string, status string, row_count bigint, "
                   "version_path string, tests string")
CONTRACT_KEY = ("dim_customers", None, "contract")


class BuildInterrupted(RuntimeError):
    """Raised when a build is told to stop early (used to exercise restarts)."""


def _read_progress(spark: SparkSession, run_folder: str) -> dict[str, dict]:
    try:
        rows = (spark.read.schema(PROGRESS_SCHEMA).option("recursiveFileLookup", "true")
                .parquet(f"{run_folder}/_progress").collect())
    except AnalysisException:
        return {}
    return {r.node: r.asDict() for r in rows}


def _write_progress(spark: SparkSession, run_folder: str, record: dict) -> None:
    frame = spark.createDataFrame([record], PROGRESS_SCHEMA)
    frame.coalesce(1).write.mode("errorifexists").parquet(
        sinks.new_version_path(f"{run_folder}/_progress/{record['node']}"))


def _severity(test_key, default: str, overrides: dict) -> str:
    return overrides.get(test_key, default)


def _has_error(results: list[dict], overrides: dict) -> bool:
    for r in results:
        key = (r["table_name"], r["column_name"], r["check_name"])
        if r["failures"] > 0 and _severity(key, r["severity"], overrides) == "error":
            return True
    return False


def refresh_marts(spark: SparkSession, static_location: str, run_folder: str,
                  loaded_location: str | None = None, overrides: dict | None = None,
                  external_parts_path: str | None = None, stop_after: str | None = None
                  ) -> DataFrame:
    """Build, test and publish every model of the raw tables; see :func:`build_marts`."""
    return build_marts(spark, read_sources(spark, static_location, loaded_location), run_folder, overrides,
                       external_parts_path, stop_after)


def build_marts(spark: SparkSession, sources: Sources, run_folder: str, overrides: dict | None = None,
                external_parts_path: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Build, test and publish every model; return the stored status table.

    ``overrides`` maps (table, column, check) to a severity ('warn' or
    'error').  ``run_folder`` holds the stored tables, progress records, the
    status table and the test report; reusing it resumes an interrupted run.
    ``stop_after`` ends the run after that node is recorded.
    """
    overrides = dict(overrides or {})
    done = _read_progress(spark, run_folder)
    stored: dict[str, DataFrame] = {}
    test_results: dict[str, list[dict]] = {}

    # Re-point tables that an earlier run stored, so downstream models read them.
    for name, entry in done.items():
        if path := entry["version_path"]:
            stored[name] = (sinks.register_table(spark, name, path) if SPEC_BY_NAME[name].stored
                            else _stored_view(spark, name, path))

    def models() -> Models:
        return Models(spark, sources, overrides=stored)

    def lookup(name: str) -> DataFrame:
        return models().get(name)

    def run_tests(node: str) -> list[dict]:
        tests = [t for t in DATA_TESTS if t.table == node]
        if not tests:
            return []
        return [r.asDict() for r in failure_counts(tests, lookup).collect()]

    def record(node: str, layer: str, status: str, row_count, path, results) -> None:
        entry = {"node": node, "layer": layer, "status": status, "row_count": row_count,
                 "version_path": path, "tests": json.dumps(results)}
        _write_progress(spark, run_folder, entry)
        done[node] = entry
        if stop_after == node:
            raise BuildInterrupted(f"stopped after {node}")

    for name in SOURCE_SCHEMAS:
        if name not in done:
            record(name, "source", "read", None, None, run_tests(name))
    for name, entry in done.items():
        test_results[name] = json.loads(entry["tests"])
    # Views live in a session, so a resumed build publishes finished ones again.
    for spec in MODEL_SPECS:
        if not spec.stored and done.get(spec.name, {}).get("status") == "built":
            sinks.materialize_view(getattr(models(), spec.name), spec.name)

    _build_models(spark, run_folder, done, stored, test_results, overrides, models, run_tests, record)
    return _finish(spark, run_folder, done, test_results, overrides, external_parts_path, sources)


# Views that are joins: their rows are stored in the run folder, so their row count, their tests
# and the tables built from them read one computation, also after a restart.
STORED_VIEWS = ("order_items", "part_suppliers")


def _stored_view(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The rows of a stored view; order lines are stored without what :func:`complete_lines` computes."""
    rows = spark.read.parquet(path)
    return complete_lines(rows).select(*ORDER_ITEM_COLUMNS) if name == "order_items" else rows


def _build_models(spark, run_folder, done, stored, test_results, overrides, models, run_tests,
                  record) -> None:
    for spec in MODEL_SPECS:
        if spec.name in done:
            continue
        upstream = upstream_closure(spec.name)
        if any(_has_error(test_results.get(n, []), overrides) for n in upstream) or any(
                done.get(n, {}).get("status") == "skipped" for n in upstream):
            record(spec.name, spec.layer, "skipped", None, None, [])
            test_results[spec.name] = []
            continue
        frame = getattr(models(), spec.name)
        path = None
        if not spec.stored:
            if spec.name in STORED_VIEWS:
                rows = frame.select(*PLACED_LINE_COLUMNS) if spec.name == "order_items" else frame
                path = sinks.write_version(rows, f"{run_folder}/views/{spec.name}")
                stored[spec.name] = frame = _stored_view(spark, spec.name, path)
            sinks.materialize_view(frame, spec.name)
        else:
            if spec.name == "dim_customers":
                contract = quality.contract_violations(frame).collect()
                if contract and _severity(CONTRACT_KEY, "error", overrides) == "error":
                    record(spec.name, spec.layer, "skipped", None, None, [])
                    test_results[spec.name] = []
                    continue
                frame = quality.conform_to_contract(frame)
            path = sinks.write_version(frame, f"{run_folder}/tables/{spec.name}", spec.sort_by)
            stored[spec.name] = spark.read.parquet(path)
        results = run_tests(spec.name)
        test_results[spec.name] = results
        if _has_error(results, overrides):
            stored.pop(spec.name, None)
            record(spec.name, spec.layer, "skipped", None, None, results)
            continue
        if spec.stored:
            stored[spec.name] = sinks.register_table(spark, spec.name, path)
        row_count = stored.get(spec.name, frame).count()
        record(spec.name, spec.layer, "built", row_count, path, results)


def _finish(spark, run_folder, done, test_results, overrides, external_parts_path, sources):
    rows = [(done[s.name]["layer"], s.name, done[s.name]["status"], done[s.name]["row_count"])
            for s in MODEL_SPECS]
    status = spark.createDataFrame(rows, "layer string, model_name string, status string, "
                                         "row_count bigint")
    all_results = [r for results in test_results.values() for r in results]
    if all_results:
        report = grade(spark.createDataFrame(all_results, "table_name string, column_name string, "
                                                          "check_name string, severity string, "
                                                          "failures bigint"), overrides)
        sinks.materialize_table(report, "data_test_report", f"{run_folder}/report")
    if external_parts_path and done.get("dim_parts", {}).get("status") == "built":
        sinks.materialize_external_table(spark.table("dim_parts"), "dim_parts_external",
                                         external_parts_path)
    return sinks.materialize_table(status, "refresh_status", f"{run_folder}/status").select(
        *STATUS_COLUMNS)
