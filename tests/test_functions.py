"""Tests for shared SQL expressions on edge cases where Spark's default behaviour is surprising."""

from datetime import date

import pytest

from catalytics.functions import numbers, parsing, times
from catalytics.functions.genres import region_of, standard_genre
from catalytics.functions.sql import all_matching_keys, code_to_label, literal


@pytest.fixture
def evaluate(spark):
    def evaluate_each(build_expr, *values):
        return list(
            spark.range(1).selectExpr([build_expr(literal(v)) for v in values]).first()
        )

    return evaluate_each


def test_literals_round_trip(evaluate):
    values = [
        'it\'s \\ "x"\n🎶',
        0.1,
        1e-300,
        float("inf"),
        2**62,
        True,
        None,
        date.min,
        [1],
    ]
    assert evaluate(str, *values) == values


def test_clip_preserves_missing_values(evaluate):
    def clip_to_unit_range(value):
        return numbers.clip(numbers.nan_to_null(value), 0, 1)

    assert evaluate(clip_to_unit_range, -0.1, 0.3, 1.2, None, float("nan")) == [
        0,
        0.3,
        1,
        None,
        None,
    ]


def test_minutes_round_half_even(evaluate):
    assert evaluate(numbers.minutes, 7_500, 8_100, 60_300, 900_000) == [
        0.12,
        0.14,
        1.0,
        15.0,
    ]


def test_last_unit_bin_includes_upper_bound(evaluate):
    bins = evaluate(
        lambda value: numbers.unit_bin(value, 10), 0.0, 0.0999, 0.1, 1.0, None
    )
    assert bins == [0, 0, 1, 9, None]


def test_genre_normalization_only_lowercases_and_trims(evaluate):
    raw_genres = ["  Indian\t", "\u3000É  P\xa0\n", "\u2028\x85", "\u200bpop"]
    normalized = ["indian", "é  p", "", "\u200bpop"]
    assert evaluate(standard_genre, *raw_genres) == normalized
    assert evaluate(standard_genre, *normalized) == normalized


def test_region_keywords_match_as_substrings(evaluate):
    assert evaluate(region_of, "design", "indie") == ["Indian/South Asian", "Global"]


@pytest.mark.parametrize(
    ("kind", "parsed", "refused"),
    [
        ("int", {"+5": 5, "-007": -7}, [" 5", "5\n", "5.0", "2147483648", "٣"]),
        (
            "double",
            {"1e-06": 1e-6, ".5": 0.5, "5.": 5},
            ["1d", "Infinity", "1e999", "0x1p3", "."],
        ),
        ("boolean", {"TRUE": True, "fAlse": False}, ["yes", "1", "t", " true"]),
    ],
)
def test_parse_value_accepts_only_valid_formats(evaluate, kind, parsed, refused):
    actual = evaluate(lambda text: parsing.parse_value(text, kind), *parsed, *refused)
    assert actual == [*parsed.values(), *[None] * len(refused)]


def test_quoted_commas_do_not_split_fields(evaluate):
    records = {
        "a": ["a"],
        ",": ["", ""],
        '"a,b",c': ["a,b", "c"],
        '"a"",""\n,",,': ['a","\n,', "", ""],
        '12" mix,7"",x': ['12" mix', '7""', "x"],
        '"Hi, you" live,"open': ["Hi, you live", '"open'],
    }
    assert evaluate(parsing.split_fields, *records) == list(records.values())


def test_utc_date_ignores_session_time_zone(evaluate):
    dates = evaluate(
        lambda n: times.utc_date(f"timestamp_micros({n})"), -1, 86_399 * 10**6
    )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1)]


def test_code_to_label_and_all_matching_keys(evaluate):
    assert evaluate(lambda code: code_to_label(code, {0: "no", 1: "yes"}), 1, 2) == [
        "yes",
        None,
    ]

    def classify_number(number):
        return all_matching_keys({"big": f"{number} > 5", "odd": f"{number} % 2 = 1"})

    assert evaluate(classify_number, 7, 2, None) == [["big", "odd"], [], []]
