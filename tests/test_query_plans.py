"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re

import pytest

from opslens.formats import logs
from opslens.operators import alerts, metrics
from opslens.plans.data import table
from opslens.plans.index import named_queries

MAX_COMPILED_METHOD_BYTES = 8000
"""JIT compilation limit. The JVM interprets larger methods, which is several times slower."""


def capture_explain_output(capsys, df, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with AQE disabled so that plans can be inspected before execution."""
    non_adaptive_session = spark.newSession()
    non_adaptive_session.conf.set("spark.sql.adaptive.enabled", False)
    return non_adaptive_session


def test_line_is_split_once_and_unused_columns_are_pruned(session, sample_dir, capsys):
    plan = capture_explain_output(
        capsys,
        metrics.endpoint_metrics_per_minute(table(session, sample_dir, "api_log")),
    )
    assert plan.count("split(_text") == 1
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan
    assert "_rest_msg" not in plan


@pytest.mark.parametrize(
    "parse", [logs.typed_api_calls, alerts.error_alerts, metrics.caller_minutes]
)
def test_codegen_for_widest_parsers_stays_under_jit_limit(
    session, sample_dir, capsys, parse
):
    code = capture_explain_output(
        capsys, parse(table(session, sample_dir, "api_log")), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_top_endpoints",
        "dense_minute_series",
        "global_count_windows",
        "silent_service_periods",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    session, sample_dir, capsys, name
):
    plan = capture_explain_output(capsys, named_queries()[name](session, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
