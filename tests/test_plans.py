"""Physical plans of the main jobs: pushed filters, no Python in the hot path."""

from __future__ import annotations

from loadlens.operators import profiles as P
from loadlens.plans import profiles as jobs
from loadlens.plans import segments as seg


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_profiles_plan(spark, sf001):
    plan = _plan(P.load_profiles(jobs.readings(spark, sf001)))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "Window" not in plan
    assert "PushedFilters: [IsNotNull(channel_id), EqualTo(channel_id,0)" in plan
    # The readings are read with exactly the four columns the curves need.
    assert "ReadSchema: struct<user_id:bigint,channel_id:int,report_time:timestamp_ntz,w:double>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_weekday_profile_plan_has_no_python(spark, sf001):
    plan = _plan(seg.weekday_profile_job(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters" in plan
