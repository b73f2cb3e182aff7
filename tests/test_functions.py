"""Tests for the scalar SQL expressions that handle text, dates, numbers and images."""

import base64
from datetime import date

import pytest

from scorebook.functions import images, parsing, rates, sql, text

CASES = {
    "trimmed": (text.trimmed, {"\t a b\xa0\u3000": "a b", "\u2028": "", None: None}),
    "squeezed": (text.squeezed, {" a \xa0\tb\n": "a b", "\xa0": ""}),
    "outside_id": (
        text.outside_id,
        {" 17.0\t": "17", "1.0.0": "1.0", "1.05": "1.05", ".0": None, " ": None},
    ),
    "person_key": (text.person_key, {"T.B. O'Brévik-2": "tbobrvik2", "ÉÉ": ""}),
    "team_key": (
        text.team_key,
        {" Reds&Blues_C.C. ": "redsandblues c c", "Fjörd": "fj rd"},
    ),
    "namesake_suffix": (
        text.without_namesake_suffix,
        {
            "A Esk\xa0(12)": "A Esk",
            "A Esk(2)": "A Esk(2)",
            "A Esk (2) ": "A Esk (2)",
            "A Esk (2)\n": "A Esk (2)",
        },
    ),
    "missing_in_profile": (
        text.PROFILE_NULL_MARKERS.to_null,
        {" NaN ": None, "NAN": "NAN", "<NA>": None, "Not Available ": "Not Available"},
    ),
    "missing_style": (
        text.STYLE_NULL_MARKERS.to_null,
        {"NOT available": None, "NAN": None, "none": "none"},
    ),
    "missing_role": (
        text.ROLE_NULL_MARKERS.matches,
        {"None": True, None: True, "\xa0": True, "<NA>": False},
    ),
    "padded_date": (
        parsing.padded_date,
        {
            "\xa02020-02-29 ": date(2020, 2, 29),
            "2021-02-29": None,
            "2020-2-9": None,
            "0000-01-01": None,
            "2020": None,
        },
    ),
    "exact_date": (parsing.exact_date, {"2020-02-29\n": None, "2020-02-29T00": None}),
    "whole_number": (
        parsing.whole_number,
        {
            " 4.0": 4,
            "9007199254740993.0": 2**53 + 1,
            str(2**63): None,
            "4.00": None,
            "-1": None,
            "1e3": None,
        },
    ),
    "real_number": (parsing.real_number, {"\xa00.5": 0.5, "nan": None, "NA": None}),
    "media_type": (
        images.media_type,
        {"C.C..JPG": "image/jpeg", "a.svg": "image/svg+xml", "a.webp": "image/webp"},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_scalar_expression_returns_expected_values(spark, case):
    build_expr, expected = CASES[case]
    input_df = spark.createDataFrame([(value,) for value in expected], "given string")
    assert dict(input_df.selectExpr("given", build_expr("given")).collect()) == expected


def test_quoting_preserves_special_characters(spark):
    value = "it's a \\ and a ` -- ${x}"
    row = (
        spark.range(1)
        .select(*sql.to_named_columns(**{value: sql.quote(value)}))
        .first()
    )
    assert row.asDict() == {value: value}


def test_rates_round_half_to_even_and_are_null_for_zero_divisor(spark):
    batting_df = spark.createDataFrame(
        [(1, 32), (3, 32), (5, 0)], "runs long, balls_faced long"
    )
    assert [
        rate
        for (rate,) in batting_df.selectExpr(
            rates.round_two_decimals(rates.STRIKE_RATE)
        ).collect()
    ] == [3.12, 9.38, None]


def test_data_uri_has_no_line_breaks(spark):
    content = bytes(range(200))
    (uri,) = (
        spark.createDataFrame([(content,)], "content binary")
        .selectExpr(images.data_uri("'x'", "content"))
        .first()
    )
    assert uri == f"data:x;base64,{base64.b64encode(content).decode()}"
