"""Test column expressions on individual values. The malformed CSV and JSON inputs are synthetic."""

import csv
import datetime as dt
import io
import math
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stepwell import ONBOARDING, Funnel, Profile
from stepwell.functions import dates, rates, records, text


def assert_maps(column_fn, expected: dict) -> None:
    input_df = SparkSession.active().createDataFrame(
        pa.table({"value": list(expected)})
    )
    assert dict(input_df.select("value", column_fn("value")).collect()) == expected


def test_rounded_percent_matches_exact_fraction_rounding(spark):
    pairs_df = spark.range(1, 401).selectExpr(
        "id AS whole", "explode(sequence(-id, id)) AS part"
    )
    percent_cols = (
        rates.rounded_percent("part", "whole", profile)
        for profile in (Profile.DASHBOARD, Profile.BATCH)
    )
    for denominator, numerator, half_up, half_even in pairs_df.select(
        "*", *percent_cols
    ).collect():
        tenths = Fraction(1000 * numerator, denominator)
        assert (half_up, half_even) == (
            math.floor(tenths + Fraction(1, 2)) / 10,
            round(tenths) / 10,
        )


def test_arithmetic_is_exact_for_trillion_row_counts(spark):
    counts_df = spark.range(1).selectExpr(
        "1000000000000L AS big", "big - 1 AS less", "big + 1 AS more"
    )
    difference = rates.product("big", "big") - rates.product("less", "more")
    assert counts_df.select(
        difference, rates.rounded_percent(F.expr("big div 16"), "big")
    ).first() == (1, 6.3)


def test_strip_removes_only_unicode_whitespace():
    zero_width_text = "\N{ZERO WIDTH SPACE}a"
    long_text = "a" + " " * 50_000 + "b"
    assert_maps(
        text.strip,
        {
            "\t\xa0 a\nb \r\n": "a\nb",
            "\N{IDEOGRAPHIC SPACE}": "",
            zero_width_text: zero_width_text,
            f" {long_text} ": long_text,
        },
    )


def test_to_flag_parses_boolean_strings():
    assert_maps(
        text.to_flag,
        {
            "YES": True,
            "Activated": True,
            "1": True,
            "n": False,
            "2": None,
            "": None,
            None: None,
        },
    )


def test_to_number_accepts_only_finite_decimals():
    valid = {"3": 3.0, "-0.5": -0.5, "+.5e1": 5.0, "4.": 4.0}
    invalid = ["NaN", "Infinity", "1e999", "0x10", "3d", ".", "1,5", "3\n", "٣"]
    assert_maps(text.to_number, valid | dict.fromkeys(invalid))


def test_week_key_truncates_dates_to_monday_and_preserves_other_labels():
    week_starts = {
        "2026-05-10": "2026-05-04",
        "05/04/2026": "2026-05-04",
        "May 4 2026": "2026-05-04",
        "Feb 29 2024": "2024-02-26",
        "2026-01-01": "2025-12-29",
        "2026-05-10T23:59:59.999": "2026-05-04",
        "2026-05-10T23:30:00-00:30": "2026-05-11",
        "2026-05-11T05:29:59+05:30": "2026-05-04",
        "2026-05-11T00:00:00Z": "2026-05-11",
    }
    labels = [
        "W1",
        "2026",
        "2026-13-40",
        "Feb 29 2026",
        "may 4 2026",
        "5/4/2026",
        "2026-05-10T25:00:00",
        None,
    ]
    assert_maps(dates.week_key, week_starts | {label: label for label in labels})


def test_elapsed_time_ignores_daylight_saving(spark):
    start = dates.timestamp_ntz_literal(dt.datetime(2026, 3, 8, 1))
    end = dates.timestamp_ntz_literal(dt.datetime(2026, 3, 8, 2, 30))
    elapsed_cols = dates.hours_between(start, end), dates.seconds_between(end, start)
    assert spark.range(1).select(*elapsed_cols).first() == (1.5, -5400)


def test_csv_parsing_round_trips_csv_writer_output():
    rng, expected = Random(0), {}
    for _ in range(500):
        cells = [
            "".join(rng.choices('a ,"\n\\é', k=rng.randrange(4)))
            for _ in range(rng.randrange(1, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(cells)
        expected[buffer.getvalue().removesuffix("\r\n")] = cells
    expected['"' + 'a""' * 50_000 + '",b'] = ['a"' * 50_000, "b"]
    malformed = dict.fromkeys(['a,"b', 'a"b', '"a"b', ' "a"', '"a" ', "a\nb"])
    assert_maps(
        lambda record: F.transform(
            records.split_csv_record(record), records.unescape_cell
        ),
        expected | malformed,
    )


def test_json_members_requires_single_strictly_valid_object():
    valid = {
        ' {"a": null, "b": {"c": 1}, "a": "x"}\n': [
            ("a", None),
            ("b", '{"c":1}'),
            ("a", "x"),
        ],
        "{}": [],
    }
    invalid = [
        '{"a": 1} x',
        '{"a": 1}]',
        "{},{}",
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "\t"}',
        "null",
    ]
    assert_maps(records.json_members, valid | dict.fromkeys([*invalid, "", None]))


def test_step_lookups_return_null_for_unknown_steps():
    assert_maps(
        ONBOARDING.key_after,
        {-1: None, 0: "signup", 5: "store_launched", 6: None, None: None},
    )
    assert_maps(ONBOARDING.order_of_key, {"signup": 1, "Signup": None})


@pytest.mark.parametrize("names", [(), ("a", "a")])
def test_funnel_rejects_empty_or_duplicate_steps(names):
    with pytest.raises(ValueError):
        Funnel.of_events(*names)
