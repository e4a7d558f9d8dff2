import csv
import hashlib
import io
import math
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from feescope.functions import names, numbers, pricing, quotes, records, services
from feescope.workspace import create_small_dataframe

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def evaluate(spark, function, types, rows):
    """Apply ``function`` to a DataFrame of ``rows`` with one column per type and collect the results."""
    columns = [f"c{i}" for i in range(len(types))]
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    df = create_small_dataframe(
        spark, rows, ", ".join(f"{c} {t}" for c, t in zip(columns, types, strict=True))
    )
    return [row[0] for row in df.select(function(*map(col, columns))).collect()]


def assert_function_outputs(spark, function, types, expected: dict):
    assert (
        dict(zip(expected, evaluate(spark, function, types, expected), strict=True))
        == expected
    )


def test_parse_number_accepts_only_finite_decimal_or_scientific_notation(spark):
    valid = {
        " 6 ": 6.0,
        ".85": 0.85,
        "1.2e1": 12.0,
        "+3.": 3.0,
        "-0.01": -0.01,
        "\v4.4\t\n": 4.4,
    }
    invalid = [
        None,
        "",
        "..",
        ".",
        "6%",
        "7d",
        "3f",
        "1,000",
        "0x1A",
        "٧",
        "1 2",
        "\xa05",
    ]
    invalid += ["nan", "inf", "1e999"]
    assert_function_outputs(
        spark, numbers.parse_number, ["string"], valid | dict.fromkeys(invalid)
    )


def test_round_half_even_uses_binary_double_value(spark):
    expected = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, 2.665: 2.66, None: None}
    assert_function_outputs(
        spark, lambda x: numbers.round_half_even(x, 2), ["double"], expected
    )


@few_examples
@given(st.lists(st.integers(-(10**7), 10**7), min_size=30), st.sampled_from([2, 3]))
def test_round_half_even_matches_numpy(spark, scaled, decimals):
    values = [n / 2000 for n in scaled]
    rounded = evaluate(
        spark, lambda x: numbers.round_half_even(x, decimals), ["double"], values
    )
    assert rounded == np.round(values, decimals).tolist()


def test_two_decimals_formats_without_negative_zero(spark):
    expected = {
        1234.5: "1234.50",
        0.125: "0.12",
        -0.004: "0.00",
        -0.006: "-0.01",
        None: None,
    }
    assert_function_outputs(spark, numbers.two_decimals, ["double"], expected)


def test_log_send_amount_defaults_null_amount_to_200(spark):
    log_amounts = evaluate(
        spark, quotes.log_send_amount, ["double"], [None, 0.0, -0.5, -1.0]
    )
    assert log_amounts == [
        pytest.approx(math.log(201)),
        0.0,
        pytest.approx(math.log(0.5)),
        None,
    ]


def test_holdout_split_uses_id_hash(spark):
    ids = [-(2**63), 2**63 - 1, *range(-5, 500)]
    expected = {
        n: int(hashlib.md5(f"42:{n}".encode()).hexdigest()[:8], 16) % 100 < 20
        for n in ids
    }
    assert_function_outputs(spark, quotes.is_held_out, ["long"], expected)


def test_periods_are_calendar_quarters_in_utc(spark):
    expected = {
        datetime(2024, 12, 31, 23, 59): "2024_4Q",
        datetime(2025, 1, 1): "2025_1Q",
    }
    assert_function_outputs(spark, quotes.period_of, ["timestamp_ntz"], expected)


def test_speed_filters(spark):
    expected = {
        (None, "any"): True,
        (None, "same_day"): False,
        ("Within minutes", "one_hour"): False,
        ("Within minutes", "same_day"): True,
        ("Less than one hour,Same day", "one_hour"): True,
        ("Less than one hour,Same day", "same_day"): False,
        ("Same day ", "same_day"): False,
    }
    assert_function_outputs(spark, services.fits_speed, ["string", "string"], expected)
    expected_fast = {
        "Within minutes": True,
        "x,Real time": True,
        "less than one hour": False,
        None: False,
    }
    assert_function_outputs(spark, services.is_fast, ["string"], expected_fast)


def test_is_overpriced_uses_strict_inequality_on_rounded_prices(spark):
    expected = {
        (5.0, 4.0): False,
        (5.004, 4.0): False,
        (5.01, 4.0): True,
        (0.0, -1.0): True,
    }
    assert_function_outputs(
        spark, pricing.is_overpriced, ["double", "double"], expected
    )


def test_price_bands_and_target_gap(spark):
    expected_bands = {
        (1, 9.0): "best",
        (2, 3.0): "low",
        (3, 5.0): "mid",
        (4, 8.0): "high",
    }
    assert_function_outputs(
        spark, pricing.price_band, ["int", "double"], expected_bands
    )
    assert_function_outputs(
        spark, pricing.target_gap, ["double"], {3.0: None, 4.5: 1.5, None: None}
    )


def fields_of(line):
    return transform(records.split_record(line), records.unquote)


@few_examples
@given(
    st.lists(
        st.lists(st.text('ab,"\n\r é\\'), min_size=2, max_size=6),
        min_size=20,
        max_size=40,
    )
)
def test_csv_quoting_round_trips(spark, rows):
    lines = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert evaluate(spark, fields_of, ["string"], lines) == rows


def test_malformed_csv_quoting_returns_null(spark):
    # These lines are deliberately malformed.
    assert_function_outputs(
        spark,
        fields_of,
        ["string"],
        dict.fromkeys(['a,"b', 'a,b"c', '"a"b,c', 'a, "b"', "a\nb", '"""']),
    )


def test_long_csv_field_is_not_truncated(spark):
    field = 'say "hi", ' * 50_000
    line = 'x,"' + field.replace('"', '""') + '"'
    assert evaluate(spark, fields_of, ["string"], [line, line[:-1]]) == [
        ["x", field],
        None,
    ]


def test_normalize_name_lowercases_and_strips_accents_and_punctuation(spark):
    expected = {
        ' Bolt  "Direct", Ltd. ': "bolt direct ltd",
        "SOCIÉTÉ": "societe",
        "Société": "societe",
        "O'Hara": "ohara",
        "送金 24": "送金 24",
        "..": None,
    }
    assert_function_outputs(spark, names.normalize_name, ["string"], expected)


def test_is_one_typo_apart_accepts_single_edit_or_transposition(spark):
    expected = {("abcd", other): True for other in ("abd", "abxd", "abcde", "acbd")}
    expected |= {("abcd", other): False for other in ("abcd", "axyd", "ab")}
    assert_function_outputs(
        spark, names.is_one_typo_apart, ["string", "string"], expected
    )
