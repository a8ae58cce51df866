"""Tests for parsing ``name=value`` lines. The lines are synthetic and many are malformed."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from opslens.formats import logs
from opslens.functions.fields import FieldLayout, explode_fields, field, select_fields
from tests.support import create_df, collect_sorted

LAYOUT = FieldLayout(leading=("t",), optional=("f", "go"), trailing=("m", "msg"))


def reference_parse_fields(line: str) -> dict[str, str]:
    parts = (token.rstrip("=").split("=") for token in line.split("&"))
    return {part[0]: part[-1] for part in parts if len(part) <= 2 and part[0]}


def parse_with_spark(spark, lines: list[str | None]) -> list[dict[str, str]]:
    df = create_df(spark, "id int, line string", enumerate(lines))
    columns = {name: field(name) for name in LAYOUT.names}
    parsed_df = select_fields(df, col("line"), LAYOUT, "id", **columns)
    return [
        {name: value for name, value in zip(LAYOUT.names, values) if value is not None}
        for _, *values in collect_sorted(parsed_df)
    ]


def test_field_parsing_rules(spark):
    cases = {
        "t=1&m=2&msg=3": {"t": "1", "m": "2", "msg": "3"},
        "t=1&f=a&go=b&m=2&msg=3": {"t": "1", "f": "a", "go": "b", "m": "2", "msg": "3"},
        "t=&m=a=b&msg=3==": {"t": "t", "msg": "3"},
        "m=1&m=2&m=3=4": {"m": "2"},
        "m=1&m": {"m": "m"},
        "msg= a\n&M=1& m=2&=3&&t==4": {"msg": " a\n"},
        "": {},
        None: {},
    }
    assert parse_with_spark(spark, list(cases)) == list(cases.values())


def test_long_lines_are_not_truncated(spark):
    value = "x" * 1_000_000
    assert parse_with_spark(spark, ["m=1&" + "a=b&" * 100_000 + f"t={value}"]) == [
        {"m": "1", "t": value}
    ]


VALUES = st.text("=&mt$\\\né😀", max_size=3)
PIECES = st.builds(
    str.__add__, st.sampled_from([*LAYOUT.names, "t=", "m=", "msg=", "f="]), VALUES
)
TYPICAL_LINES = st.builds(
    lambda names, values: "&".join(
        f"{name}={value}" for name, value in zip(names, values)
    ),
    st.sampled_from([LAYOUT.names, LAYOUT.leading + LAYOUT.trailing]),
    st.lists(VALUES, min_size=5, max_size=5),
)
LINES = TYPICAL_LINES | st.lists(PIECES, max_size=6).map("&".join)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(LINES, min_size=100, max_size=100))
def test_parser_matches_reference_implementation(spark, lines):
    expected = [reference_parse_fields(line) for line in lines]
    expected_layout_fields = [
        {name: fields[name] for name in fields.keys() & LAYOUT.names}
        for fields in expected
    ]
    assert parse_with_spark(spark, lines) == expected_layout_fields

    df = create_df(spark, "id int, line string", enumerate(lines))
    pairs = [(n, *pair) for n, fields in enumerate(expected) for pair in fields.items()]
    assert collect_sorted(explode_fields(df, col("line")).drop("line")) == sorted(pairs)


def test_field_names_reject_sql_injection():
    with pytest.raises(ValueError, match="field names"):
        FieldLayout(("t'",))


def test_only_app_log_strips_prefix_before_marker(spark):
    df = create_df(spark, "line string", [("INFO t=1&r=2",), ("port=80&r=3",)])
    columns = {"t": field("t"), "r": field("r")}
    assert collect_sorted(logs.APP_LOG.lines(df, **columns)) == [
        ("1", "2"),
        ("80", "3"),
    ]
    assert collect_sorted(logs.API_LOG.lines(df, **columns)) == [
        (None, "2"),
        (None, "3"),
    ]


def test_metrics_and_counters_classify_calls_differently(spark):
    cases = {
        "t=1&r=26.5&s=": (26.5, False, "time1", "fail"),
        "t=2&r=-5&s=1": (-5.0, False, "time3", "success"),
        "t=3&r=NaN&s=0": (0.0, True, "time1", "fail"),
        "t=4&r= 1000\r": (1000.0, True, "time2", "fail"),
        "t=5&r=3000000000&s=1": (3e9, False, "time1", "success"),
    }
    classified_df = logs.API_LOG.lines(
        create_df(spark, "line string", [(line,) for line in cases]),
        "line",
        response=logs.response_ms(),
        is_fail=logs.is_fail(),
        bucket=logs.latency_bucket(),
        outcome=logs.outcome(),
    )
    assert collect_sorted(classified_df) == [
        (line, *expected) for line, expected in cases.items()
    ]
