"""Test column expressions against plain Python. The malformed JSON and CSV inputs are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope.functions import dates, measures, parsing, text
from tests.support import amount, make_date_row, rows

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
csv_text = st.text(alphabet='a ,"\\é🌲', max_size=12)


def evaluate(spark, expression, **columns) -> list:
    """Evaluate an expression over the given columns and return one value per row."""
    df = spark.createDataFrame(pa.table(columns))
    return [value for (value,) in rows(df.select(expression))]


def test_half_up_and_half_even_rounding_are_exact(spark):
    pairs = [(p, q) for p in range(-40, 41) for q in (-16, 3, 8, 16, 200, 400)]
    pairs += [(11001, 200), (10**16 + 5 * 10**13 - 1, 10**16 - 1), (5 * 10**13, 10**16)]
    columns = dict(zip("pq", zip(*pairs)))
    ratio = measures.exact_ratio("p", "q")
    exact = [Fraction(p, q) * 100 for p, q in pairs]

    half_up = [
        math.copysign(math.floor(abs(x) + Fraction(1, 2)), x) / 100 for x in exact
    ]
    assert evaluate(spark, measures.round_half_up(ratio, 2), **columns) == half_up
    half_even = [round(x) / 100 for x in exact]
    assert evaluate(spark, measures.round_half_even(ratio, 2), **columns) == half_even


def test_zero_denominator_returns_null(spark):
    for ratio_fn in (
        measures.exact_percent,
        measures.percent,
        measures.rounded_volatility,
    ):
        assert evaluate(spark, ratio_fn("p", "q"), p=[1], q=[0]) == [None]


def test_volatility_rounding_ignores_floating_point_noise_at_ties(spark):
    deviations = [math.nextafter(1, 0), 1.0, math.nextafter(1, 2)]
    rounded = measures.rounded_volatility("std", F.lit(16.0))
    assert evaluate(spark, rounded, std=deviations) == [6.2] * 3


@few_examples
@given(st.lists(st.integers(1 - 10**10, 10**10 - 1), min_size=200, max_size=200))
def test_cents_to_decimal_round_trip_is_exact(spark, values):
    assert (
        evaluate(spark, measures.cents(measures.cents_to_decimal("c")), c=values)
        == values
    )


@few_examples
@given(st.lists(csv_text.filter(bool), min_size=100, max_size=100))
def test_csv_fields_match_stdlib_reader_including_malformed_quoting(spark, lines):
    expected = [next(csv.reader([line])) for line in lines]
    assert evaluate(spark, parsing.csv_fields("line"), line=lines) == expected


@few_examples
@given(st.lists(st.text(alphabet='a,"\r\n', max_size=25), min_size=60, max_size=60))
def test_csv_records_match_stdlib_reader(spark, files):
    expected = [
        [row for row in csv.reader(io.StringIO(file, newline="")) if row]
        for file in files
    ]
    records = F.transform(parsing.split_csv_records("file"), parsing.csv_fields)
    assert evaluate(spark, records, file=files) == expected


def test_long_quoted_field_is_not_truncated(spark):
    line = '"' + 'a,""' * 50_000 + '",b'
    assert evaluate(spark, parsing.csv_fields("line"), line=[line]) == [
        ['a,"' * 50_000, "b"]
    ]


def test_parse_json_object_requires_single_complete_object(spark):
    valid_json = '{"items": [{"a": 1}, {"a": 2}], "closed": true, "note": "]}"}'
    invalid = [valid_json[:length] for length in range(len(valid_json))]
    invalid += [
        None,
        "null",
        "[{}]",
        '""',
        "{}{}",
        "{},{}",
        "{}]}",
        "{} x",
        "{'a':1}",
        '{"a":NaN}',
    ]
    parsed = parsing.parse_json_object(F.col("body"), "items array<struct<a int>>")

    assert evaluate(spark, parsed, body=invalid) == [None] * len(invalid)
    expected = [{"items": [{"a": 1}, {"a": 2}]}, {"items": None}]
    assert evaluate(spark, parsed, body=[valid_json, " {\n} "]) == expected


def test_parse_json_object_rejects_invalid_syntax_but_tolerates_type_mismatches(spark):
    parsed = parsing.parse_json_object(F.col("body"), "price int, onSale boolean")
    injection_payloads = [
        '{"price":5}],"x":[1',
        '{}],"items":[{},{"price":5}',
        '{"price":5},{}]}',
    ]
    assert evaluate(spark, parsed, body=injection_payloads) == [None] * 3
    type_mismatches = ['{"price":5,"onSale":1}', '{"price":[],"onSale":false}']
    expected = [{"price": 5, "onSale": True}, {"price": None, "onSale": False}]
    assert evaluate(spark, parsed, body=type_mismatches) == expected


def test_try_parse_money_accepts_only_plain_decimals_in_range(spark):
    valid = {
        "7": 7,
        "+7.": 7,
        "-.5": -0.5,
        "1.005": 1.01,
        "-1.005": -1.01,
        "99999999": 99999999,
    }
    invalid = [
        "",
        " 7",
        "7\n",
        "1e2",
        "$7",
        "1,000",
        "NaN",
        "123456789",
        "99999999.995",
        "٧",
    ]
    parsed = evaluate(
        spark, parsing.try_parse_money(F.col("text")), text=[*valid, *invalid]
    )
    assert parsed == [*map(amount, valid.values()), *[None] * len(invalid)]


def test_title_case_matches_str_title(spark):
    terms = ["road bike", "two-person TENT", "écru 4x4", "men's", " a  b ", ""]
    assert evaluate(spark, text.title_case(F.col("t")), t=terms) == [
        term.title() for term in terms
    ]


def test_fold_ascii_preserves_non_ascii_characters(spark):
    assert evaluate(spark, text.fold_ascii("t"), t=["  ØRN É\t "]) == ["Ørn É\t"]


def test_calendar_attributes_over_leap_year(spark):
    days = [dt.date(2023, 12, 30) + dt.timedelta(days=offset) for offset in range(370)]
    attributes = dates.calendar_attributes(F.col("date_id"))
    calendar_df = spark.createDataFrame(pa.table({"date_id": days})).withColumns(
        attributes
    )
    assert rows(calendar_df) == [make_date_row(date) for date in days]


def test_date_and_hour_truncation_use_utc(spark):
    timestamps = [
        dt.datetime(2024, 2, 29, 23, 59, 59, 999999, dt.UTC),
        dt.datetime(2024, 3, 1, tzinfo=dt.UTC),
        dt.datetime(1969, 12, 31, 23, 59, 59, 500000, dt.UTC),
    ]
    assert evaluate(spark, dates.utc_date("t"), t=timestamps) == [
        ts.date() for ts in timestamps
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate(spark, dates.utc_hour("t"), t=timestamps) == hours


@pytest.mark.parametrize(
    "argument", ["2024-02-30", "2024-3-1", "20240301", "yesterday", ""]
)
def test_parse_date_rejects_invalid_input(argument):
    with pytest.raises(ValueError):
        dates.parse_date(argument)
