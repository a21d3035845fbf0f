"""Unit tests for the column expressions. The malformed inputs are synthetic."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterclose.functions import bands, numbers, periods, text

D = Decimal

CASES = {
    numbers.operator_number: {
        " 123456.0 ": 123456,
        "12.345-6": 123456,
        "123.00": 12300,
        "007": 7,
        "7.0.0": 70,
        "-7": 7,
        "7.0\n": 7,
        "abc": None,
        "": None,
        None: None,
        "9" * 19: None,
        "0" * 40 + "7": 7,
    },
    numbers.account_code: {
        "3.1.1": "311",
        " 41 ": "41",
        "311.0": "3110",
        "TOTAL": "",
        None: "",
    },
    numbers.lenient_amount: {
        "1.234,56": D("1234.56"),
        "R$ -1.234,56": D("-1234.56"),
        ",5": D("0.5"),
        "1234.56": 123456,
        "(10,00)": 10,
        "10,00-": 0,
        "1,2,3": 0,
        "1e3": 13,
        "-": 0,
        "": 0,
        None: 0,
        "-0,005": D("-0.01"),
        "9" * 18 + ",995": 0,
        "0," + "4" * 60: D("0.44"),
    },
    numbers.strict_amount: {
        "1234,56": D("1234.56"),
        "1.234,56": None,
        "abc": None,
        None: None,
        "\xa0+1e3\t": 1000,
        ".5": D("0.5"),
        "1e18": None,
        "1e-999999999": 0,
        "0e999": 0,
        "1e2147483647": None,
        "NaN": None,
        "1d": None,
    },
    numbers.whole_number: {
        "007": 7,
        "311.0": 311,
        "311.5": None,
        "": None,
        " -7 ": -7,
        "+1e3": 1000,
        "1200e-2": 12,
        "125e-1": None,
        "7." + "0" * 50 + "1": None,
        "7." + "0" * 50: 7,
        "0.0": 0,
        "1e-999999999": None,
        "0.4": None,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "7,0": None,
    },
    text.trimmed_or_null: {
        " Alfa\t": "Alfa",
        "\xa0a b" + chr(0x2003): "a b",
        "  ": None,
        None: None,
    },
    text.sheet_name: {
        "1T/2024:[a]": "1T_2024__a_",
        "a\\?*": "a___",
        "x" * 40: "x" * 31,
        "": "NAN",
        None: "NAN",
    },
    periods.period_of_path: {
        "2024/1T2024.zip": "1T2024",
        "2024/1T2023.zip": None,
        "2024/5T2024.zip": None,
        "2024/1T2024.zip\n": None,
    },
    periods.last_day_of: {
        "1T2024": date(2024, 3, 31),
        "4T1999": date(1999, 12, 31),
        None: None,
    },
    periods.date_in_name: {
        "base_01_02_2025.xlsx": date(2025, 2, 1),
        "base_old.xlsx": None,
        "base_31_02_2025_01_01_2025.xlsx": None,
        "base_01_01_0000.xlsx": None,
    },
    bands.age_band: {
        0.0: None,
        30.0: "<30",
        30.5: "30-50",
        50.0: "30-50",
        100.0: ">50",
        101.0: None,
        None: None,
    },
}


def apply_column_function(spark, function, values):
    df = spark.createDataFrame(pa.table({"cell": list(values)}))
    return [row[0] for row in df.select(function(F.col("cell"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert (
        dict(
            zip(
                CASES[function], apply_column_function(spark, function, CASES[function])
            )
        )
        == CASES[function]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_amount_passes_through_numeric_input(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = spark.sql(
        "SELECT 1234.56D AS a, -1.5E7D AS b, 12 AS c, 0.125 AS d, double('NaN') AS e, '1234.56' AS text"
    )
    amounts = df.select(*map(numbers.lenient_amount, map(F.col, df.columns))).first()
    assert list(amounts) == list(
        map(Decimal, ["1234.56", "-15000000", "12", "0.13", "0", "123456"])
    )


def test_parses_period_labels_into_sort_keys(spark):
    sort_keys = {
        "1T2023": [2023, 1],
        "4T79": [2079, 4],
        "1T80": [1980, 1],
        "5T2023": [9999, 9],
        "1T202": [9999, 9],
    }
    sort_keys[None] = [9999, 9]
    assert apply_column_function(
        spark, lambda label: F.array(*periods.parse_year_and_quarter(label)), sort_keys
    ) == list(sort_keys.values())


def test_quarter_index_round_trips(spark):
    labels = ["1T0000", "4T0999", "4T2023", "1T2024"]
    assert (
        apply_column_function(
            spark,
            lambda label: periods.period_from_index(periods.quarter_index(label)),
            labels,
        )
        == labels
    )


def test_path_segments_are_safe_and_distinct(spark):
    labels = [
        "1T2024",
        "1t2024",
        "1T/2024",
        "1T:2024",
        "",
        None,
        "null",
        "../..",
        "_hidden",
        "x" * 500,
        "x" * 501,
    ]
    segments = apply_column_function(spark, text.path_segment, labels)
    assert segments[0] == "1T2024"
    assert len({segment.lower() for segment in segments}) == len(labels)
    assert all(re.fullmatch("[A-Za-z0-9-]{1,80}", segment) for segment in segments)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-(10**20) + 1, 10**20 - 1), min_size=50, max_size=50))
def test_formatted_amount_round_trips(spark, cents):
    amounts = [D(value).scaleb(-2) for value in cents]
    formatted_amounts = [
        f"R$ {amount:,.2f}".translate(str.maketrans(",.", ".,")) for amount in amounts
    ]
    assert (
        apply_column_function(spark, numbers.lenient_amount, formatted_amounts)
        == amounts
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0000159.e-+", max_size=6), min_size=150, max_size=150))
def test_strict_parsers_match_exact_arithmetic(spark, raw_values):
    values = [
        (
            Fraction(raw)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", raw)
            else None
        )
        for raw in raw_values
    ]
    expected_integers = [
        v if v is not None and v.denominator == 1 and abs(v) < 2**63 else None
        for v in values
    ]
    expected_amounts = [
        (
            D(raw).quantize(D("0.01"), ROUND_HALF_UP)
            if value is not None and abs(value) < 10**18
            else None
        )
        for raw, value in zip(raw_values, values)
    ]
    assert (
        apply_column_function(spark, numbers.whole_number, raw_values)
        == expected_integers
    )
    assert (
        apply_column_function(spark, numbers.plain_amount, raw_values)
        == expected_amounts
    )
