"""Tests for column functions on hand-picked values, with and without ANSI mode."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, parse_json

from shelftalk.functions import numbers, payloads, products, text, times
from tests.builders import create_df
from tests.comparison import collect_rows

NAN, INF = float("nan"), float("inf")


@pytest.fixture(params=["true", "false"])
def check(request, spark, configure):
    configure(
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )

    def assert_cases(column_fn, data_type, cases):
        input_df = create_df(
            spark, f"value {data_type}", [(value,) for value, _ in cases]
        )
        results = collect_rows(input_df.select(column_fn(col("value")).alias("result")))
        assert [result for (result,) in results] == [expected for _, expected in cases]

    return assert_cases


def test_normalize_text_trims_spaces_only(check):
    cases = [(" \tÉ A\n ", "\té a\n"), ("\xa0A", "\xa0a"), (None, None)]
    check(text.normalize_text, "string", cases)


def test_strip_whitespace_matches_python_strip(check):
    chars = map(chr, [*range(256), *range(0x2000, 0x2070), 0x3000])
    values = [f"{char}A b{char}" for char in chars]
    check(text.strip_whitespace, "string", [(value, value.strip()) for value in values])


def test_missing_reviewer_names_default_to_anonymous(check):
    missing_names = [(name, "anonymous") for name in ("n/a", "null", "", None)]
    check(text.canonical_reviewer, "string", [*missing_names, ("na", "na")])


def test_preview_counts_code_points_and_always_appends_suffix(check):
    cases = [("👍👍👍", "👍👍..."), ("", "..."), (None, None)]
    check(lambda value: text.text_preview(value, 2, "..."), "string", cases)


def test_words_are_alphanumeric_tokens(check):
    check(
        text.words,
        "string",
        [("it's 4½ 箱_é", ["it", "s", "4½", "箱", "é"]), ("👍", [])],
    )


def test_word_pairs_returns_bigrams(check):
    bigrams = [{"first": "a", "second": "b"}, {"first": "b", "second": "c"}]
    check(
        text.word_pairs,
        "array<string>",
        [(["a", "b", "c"], bigrams), (["a"], []), ([], [])],
    )


def test_parses_integers(check):
    invalid = [
        (value, None) for value in ("12.0", " 1", "1\n", "9223372036854775808", "", "x")
    ]
    check(numbers.whole_number, "string", [("+007", 7), ("-1", -1), *invalid])


def test_parses_decimal_numbers(check):
    valid = [(".5", 0.5), ("5.", 5.0), ("-1E2", -100.0)]
    invalid = [
        (value, None) for value in ("nan", "Infinity", "4d", "0x1p2", ".", "1,5")
    ]
    check(numbers.decimal_number, "string", valid + invalid)


def test_truncates_doubles_to_integers(check):
    cases = [(4.7, 4), (-1.5, -1), (NAN, None), (INF, None), (3e9, None)]
    check(numbers.truncated, "double", cases)


def test_non_finite_values_become_null(check):
    check(numbers.finite, "double", [(-2.0, -2.0), (NAN, None), (-INF, None)])


def test_extracts_dollar_amounts(check):
    cases = [
        ("From $1,299.99 to $1,500", 1299.99),
        ("$ 5 or $6.", 6.0),
        ("$1,,2,", 12.0),
    ]
    check(
        numbers.dollar_amount,
        "string",
        [*cases, ("$.99", None), ("5 €", None), (None, None)],
    )


def test_timestamps_without_offset_default_to_utc(check):
    cases = [
        ("2024-03-03", datetime(2024, 3, 3)),
        (" 2024-03-03 23:30 ", datetime(2024, 3, 3, 23, 30)),
        ("2024-03-03T23:30:00.25", datetime(2024, 3, 3, 23, 30, 0, 250_000)),
        ("2024-03-03T23:30:00-05:00", datetime(2024, 3, 4, 4, 30)),
        ("2024-03-03T23:30+09:30", datetime(2024, 3, 3, 14)),
    ]
    invalid = [
        "2024",
        "2023-02-29",
        "10:00:00",
        "2024-03-03 10:00:00 CET",
        "2024-03-03\n",
        "today",
    ]
    check(
        times.parse_timestamp, "string", [*cases, *((value, None) for value in invalid)]
    )


def test_converts_epoch_seconds_to_dates(check):
    cases = [(86399.9, date(1970, 1, 1)), (-0.5, date(1969, 12, 31))]
    check(
        times.epoch_date, "double", [*cases, (NAN, None), (1e300, None), (None, None)]
    )


def test_main_category_is_third_path_segment(check):
    check(
        products.main_category,
        "string",
        [("a, b, c, d", "c"), ("a, b,c", None), (None, None)],
    )


def test_category_path_skips_missing_names(check):
    nodes = [{"name": "a"}, {"name": None}, {"name": ""}, None, {"name": "b"}]
    cases = [(nodes, "a, b"), ([], ""), (None, "")]
    check(products.join_category_path, "array<struct<name string>>", cases)


def test_body_must_be_one_complete_json_value(check):
    def is_json(body):
        return payloads.unwrap_json_value(payloads.parse_wrapped_json(body)).isNotNull()

    # These synthetic bodies are intentionally malformed.
    invalid = ["{} x", "{}{}", "{},1", "{}]", '{"a":', "{'a':1}", "", " ", None]
    valid = [' {"a": 1}\n', "null", "[]", "5"]
    check(is_json, "string", [(body, body in valid) for body in [*valid, *invalid]])


def test_extracts_reviewer_name_from_each_payload_shape(check):
    cases = [
        ('{"name": "A"}', ["A", "A"]),
        ('{"name": null}', [None, None]),
        ('[{"name": "A"}, {"name": "B"}]', ["N/A", "A"]),
        ('[{"name": null}]', ["N/A", None]),
        *(
            (payload, ["N/A", "Anonymous"])
            for payload in ("[]", "{}", '"A"', "null", "[{}]", None)
        ),
    ]

    def extract_reviewer_names(payload):
        parsed = parse_json(payload)
        return array(
            payloads.reviewer_from_object(parsed), payloads.reviewer_from_any(parsed)
        )

    check(extract_reviewer_names, "string", cases)
