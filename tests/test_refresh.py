"""The batch build: publishing with overrides, resuming after an interruption, reruns."""

import tempfile

import pytest

from salesmart.plans import refresh
from salesmart.plans.data_tests import DATA_TESTS
from salesmart.plans.models import MODEL_SPECS, Models
from tests.compare import assert_same_bag

RELAXED = {t.key: "warn" for t in DATA_TESTS}
RELAXED[refresh.CONTRACT_KEY] = "warn"


def status_of(df):
    return {r.model_name: (r.layer, r.status, r.row_count) for r in df.collect()}


@pytest.fixture(scope="module")
def relaxed_run(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    return folder, status_of(refresh.refresh_marts(spark, sf0001, folder, overrides=RELAXED))


def test_relaxed_build_publishes_every_model(spark, sf0001, relaxed_run):
    _, status = relaxed_run
    assert set(status) == {s.name for s in MODEL_SPECS}
    assert all(s == "built" for _, s, _ in status.values())
    fresh = Models.from_location(spark, sf0001)
    for spec in MODEL_SPECS:
        if spec.stored and spec.name != "dim_customers":
            stored = spark.table(spec.name)
            assert status[spec.name][2] == stored.count()
            assert_same_bag(stored, [tuple(r) for r in getattr(fresh, spec.name).collect()])


def test_default_severities_skip_downstream_of_errors(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    status = status_of(refresh.refresh_marts(spark, sf0001, folder))
    assert status["time_spine_daily"] == ("utils", "built", 13514)
    assert status["time_spine_hourly"] == ("utils", "built", 324336)
    # Dangling line keys fail an error-level source test, so everything on lines is skipped.
    for name in ("stg_line_items", "order_items", "fct_order_items", "monthly_gross_revenue"):
        assert status[name][1:] == ("skipped", None)


def test_interrupted_build_resumes_without_rebuilding(spark, sf0001, relaxed_run):
    _, expected = relaxed_run
    folder = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    with pytest.raises(refresh.BuildInterrupted):
        refresh.refresh_marts(spark, sf0001, folder, overrides=RELAXED, stop_after="dim_customers")
    before = refresh._read_progress(spark, folder)
    assert "dim_customers" in before and "fct_orders" not in before
    later = spark.newSession()  # views of the first session are not visible here
    resumed = status_of(refresh.refresh_marts(later, sf0001, folder, overrides=RELAXED))
    assert resumed == expected
    for spec in MODEL_SPECS:
        assert later.table(spec.name).count() == resumed[spec.name][2]
    after = refresh._read_progress(spark, folder)
    for name, record in before.items():
        assert after[name] == record
    again = status_of(refresh.refresh_marts(spark, sf0001, folder, overrides=RELAXED))
    assert again == expected
    assert refresh._read_progress(spark, folder) == after
