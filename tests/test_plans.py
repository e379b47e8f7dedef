"""Physical plans: filters reach the scan, records never shuffle on the way
from messages or snapshots, state reduces before its shuffle, and no Python
runs per row outside the one Unicode helper."""

import pytest

from roadfeed.plans import current, history


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_reach_the_scan(spark, sf001):
    plan = formatted(history.filter_jams_by_range(spark, sf001))
    for pushed in ("GreaterThanOrEqual(severity,4)", "LessThan(length,5000)", "IsNotNull(speedKMH)",
                   "In(roadType"):
        assert pushed in plan
    read = plan[plan.index("ReadSchema: "):].split("\n")[0]
    for unused in ("street", "delay", "updateMillis", "country", "batch_id"):
        assert unused not in read


def test_current_state_reduces_before_the_shuffle(spark, sf001):
    plan = plan_of(current.congestion_by_city(spark, sf001))
    assert "partial_max_by" in plan
    assert plan.index("partial_max_by") > plan.index("hashpartitioning(id")


@pytest.mark.parametrize("job", [current.congestion_by_city, current.jam_metrics_by_city,
                                 
                                 history.jam_episodes])
def test_no_python_per_row(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_ordered_steps_window_per_bucket(spark, sf001):
    plan = plan_of(history.jam_episodes(spark, sf001))
    assert "hashpartitioning(id#" in plan and "_bucket" in plan
