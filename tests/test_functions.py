"""Tests for text, time and JSON expressions. The malformed inputs are synthetic."""

from __future__ import annotations

import re
from datetime import datetime
from functools import partial

from pyspark.sql.functions import col, unix_seconds

from opslens.functions import clock, text
from opslens.functions.json_body import is_object, json_field, with_json_columns
from tests.support import at, create_df, collect_sorted


def assert_maps(spark, function, cases: dict, input_type: str = "string") -> None:
    df = create_df(spark, f"id int, x {input_type}", enumerate(cases))
    results = [
        value for _, value in collect_sorted(df.select("id", function(col("x"))))
    ]
    assert dict(zip(cases, results)) == cases


def test_is_blank_matches_null_empty_space_tab_cr_and_lf(spark):
    cases = {
        None: True,
        "": True,
        " \t\r\n": True,
        "\f": False,
        "　": False,
        " a": False,
    }
    assert_maps(spark, text.is_blank, cases)


def test_integer_parsing_is_strict(spark):
    cases = {"+07": 7, "-9223372036854775808": -(2**63), "9223372036854775808": None}
    assert_maps(
        spark, text.integer, cases | dict.fromkeys([" 1", "1\n", "1.0", "", "٢", None])
    )


def test_decimal_parsing_accepts_only_plain_notation(spark):
    cases = {" -1.50\r\n": -1.5, "+3": 3.0}
    assert_maps(
        spark,
        text.plain_decimal,
        cases | dict.fromkeys(["1.", ".5", "1e3", "NaN", "1d"]),
    )


def test_empty_string_splits_to_empty_array(spark):
    cases = {"": [], ",": ["", ""], "a,,b,": ["a", "", "b", ""], None: None}
    assert_maps(spark, lambda x: text.split_items(x, ","), cases)


def test_md5_hex_formats(spark):
    assert_maps(
        spark, text.md5_upper, {"a": "0CC175B9C0F1B6A831C399E269772661", None: None}
    )
    assert_maps(
        spark, text.md5_number, {"a": "cc175b9c0f1b6a831c399e269772661", None: None}
    )


def test_sanitized_names_are_valid_and_unique(spark):
    names = ["shop_v1", "a/b", "a b", "", "..", "_hidden", "é", "n" * 300, "n" * 301]
    df = create_df(spark, "name string", [(name,) for name in names])
    sanitized = dict(
        collect_sorted(df.withColumn("portable", text.sanitize_name(col("name"))))
    )
    assert sanitized["shop_v1"] == "shop_v1"
    assert len(set(sanitized.values())) == len(names)
    assert all(
        re.fullmatch("[a-z][a-z0-9_-]{0,127}", name) for name in sanitized.values()
    )


def test_only_valid_timestamps_are_parsed(spark):
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "0000-01-01 00:00:00",
    ]
    valid_cases = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    assert_maps(spark, clock.real_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_instants_use_log_timezone_not_session_timezone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    cases = {datetime(2018, 9, 14, 11, 12, 21): 1536894741, dst_gap_time: 1710009000}
    assert_maps(
        spark, lambda x: unix_seconds(clock.to_instant(x)), cases, "timestamp_ntz"
    )
    round_trip_cases = {
        time: time for time in [*cases, datetime(1500, 1, 1, 0, 0, 0, 1)]
    }
    assert_maps(
        spark,
        lambda x: clock.to_local(clock.to_instant(x)),
        round_trip_cases,
        "timestamp_ntz",
    )


def test_utc2local_is_registered_as_sql_function(spark):
    clock.register_sql_functions(spark)
    converted_df = spark.sql("SELECT utc2local(timestamp_seconds(0))")
    assert collect_sorted(converted_df) == [(datetime(1970, 1, 1, 8),)]


def test_floor_time_and_elapsed_round_down(spark):
    days = {
        datetime(1969, 12, 31, 5): datetime(1969, 12, 31),
        at(1): datetime(2024, 2, 28),
    }
    assert_maps(spark, lambda x: clock.floor_time(x, clock.DAY), days, "timestamp_ntz")
    elapsed_ms = partial(
        clock.elapsed, clock.time_literal(at(0)), unit=clock.MILLISECOND
    )
    assert_maps(spark, elapsed_ms, {at(-0.0005): -1, at(0.0015): 1}, "timestamp_ntz")


def test_body_must_be_single_valid_json_object(spark):
    valid_cases = {
        "{}": None,
        ' {"a": 7}\n': "7",
        '{"A":"x","a":null}': None,
        '{"a":"\\u00e9"}': "é",
    }
    invalid_inputs = [
        None,
        "",
        "null",
        "[]",
        '[{"a":1}]',
        '{"a":1}x',
        "{},{}",
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid_inputs += [
        '{"a":1,}',
        '{"a":01}',
        '{"a":"raw\ttab"}',
        '{"a":1}]',
        "{},null]",
    ]
    df = create_df(
        spark, "body string", [(body,) for body in [*valid_cases, *invalid_inputs]]
    )
    parsed_df = with_json_columns(
        df, col("body"), ["a"], valid=is_object(), a=json_field("a")
    )
    assert dict(collect_sorted(parsed_df.filter("valid").drop("valid"))) == valid_cases
