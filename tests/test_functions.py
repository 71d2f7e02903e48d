"""Tests for the scalar SQL expressions, checked against Python's parsers and hand-computed values."""

import itertools
import json
import random
from datetime import date
from urllib.parse import unquote_plus

from rentfold.functions import csv_text
from rentfold.functions.measures import safe_divide
from rentfold.functions.object_keys import (
    audit_key,
    is_raw_csv,
    to_json_string,
    url_decode,
)
from rentfold.functions.parsing import strict_date, strict_flag, strict_number
from rentfold.functions.text import (
    WHITE_SPACE,
    trim_to_empty,
    build_code_list,
    to_sql_literal,
)
from tests.support import by_hand
from tests.support.results import collect_rows
from tests.support.tables import create_df


def evaluate(spark, expression, texts):
    return dict(
        collect_rows(
            create_df(spark, [(text,) for text in texts], "text string"),
            "text",
            f"{expression} as result",
        )
    )


def enumerate_strings(alphabet, max_length):
    return [
        "".join(parts)
        for length in range(max_length + 1)
        for parts in itertools.product(alphabet, repeat=length)
    ]


def test_trim_to_empty_strips_only_leading_and_trailing_unicode_whitespace(spark):
    texts = enumerate_strings([*WHITE_SPACE, "a", "~", "à", "\u200b", "\x1f", "😀"], 3)
    expected = {None: "", **{text: text.strip(WHITE_SPACE) for text in texts}}
    assert evaluate(spark, trim_to_empty("text"), expected) == expected


def test_strict_date_accepts_only_valid_dates_in_expected_format(spark):
    invalid_inputs = [
        "",
        "2026-03",
        "20260304",
        "04/03/2026",
        "2026-02-30",
        "2026-003-04",
        "+2026-03-04",
        "2026-03-04 10:00",
    ]
    expected = {
        "2026-03-04": date(2026, 3, 4),
        "2026-3-4": date(2026, 3, 4),
        "2024-02-29": date(2024, 2, 29),
        "1677-09-22": date(1677, 9, 22),
        "2262-04-11": date(2262, 4, 11),
        **dict.fromkeys(
            [
                *invalid_inputs,
                "1677-09-21",
                "2262-04-12",
                "9999-12-31",
                "2026-03-04\n",
                "２０２６-03-04",
                None,
            ]
        ),
    }
    assert evaluate(spark, strict_date("text"), expected) == expected


def test_strict_number_accepts_only_finite_unformatted_numbers(spark):
    invalid_inputs = [
        "",
        ".",
        "-",
        "e5",
        "1e",
        "5d",
        "5f",
        "$5",
        "1,200",
        "1_0",
        "0x10",
        "NaN",
        "inf",
        "1e999",
        "٣",
        None,
    ]
    expected = {
        "+5": 5,
        "005": 5,
        "5.": 5,
        ".5": 0.5,
        "1.2e2": 120,
        "5E0": 5,
        "-1": -1,
        **dict.fromkeys(invalid_inputs),
    }
    assert evaluate(spark, strict_number("text"), expected) == expected


def test_strict_flag_accepts_only_zero_or_one(spark):
    expected = {"0": 0, "1": 1, **dict.fromkeys(["01", "1.0", "Y", "true", ""])}
    assert evaluate(spark, strict_flag("text"), expected) == expected


def test_safe_divide_returns_null_for_zero_or_null_denominator(spark):
    assert evaluate(spark, safe_divide("1", "text"), ["4", "0", None]) == {
        "4": 0.25,
        "0": None,
        None: None,
    }


def test_code_lists_are_sorted_and_null_when_empty(spark):
    codes_expr = build_code_list(
        {"B": "contains(text, 'b')", "A": "contains(text, 'a')"}
    )
    assert evaluate(spark, codes_expr, ["ba", "b", "", None]) == {
        "ba": "A;B",
        "b": "B",
        "": None,
        None: None,
    }


def test_literals_round_trip_through_sql_parser(spark):
    text = "it's \\n ${spark.master} \n é😀"
    assert spark.sql(f"select {to_sql_literal(text)}").first()[0] == text


def test_url_decode_matches_unquote_plus(spark):
    # Synthetic object keys, most of them deliberately malformed.
    keys = enumerate_strings(
        [
            "+",
            "%",
            "%2B",
            "%25",
            "41",
            "%C3",
            "%bc",
            "%ED",
            "%A0",
            "%F0%9F",
            "%98%80",
            "ü",
            "z",
        ],
        3,
    )
    assert evaluate(spark, url_decode("text"), keys) == {
        key: unquote_plus(key) for key in keys
    }


def test_is_raw_csv_ignores_case_only_in_file_extension(spark):
    keys = [
        "raw/a.csv",
        "raw/a.CsV",
        "raw/.csv",
        "Raw/a.csv",
        "raw/a.csv.gz",
        "raw/acsv",
        "raw/a.csv\n",
        "audit/a.csv",
    ]
    assert [
        key
        for key, is_raw in evaluate(spark, is_raw_csv("text"), keys).items()
        if is_raw
    ] == keys[:3]


def test_json_strings_and_audit_keys_match_json_module(spark):
    rng = random.Random(1)
    alphabet = [*map(chr, range(256)), "\u2028", "\uffff", "😀", "\U0010ffff"]
    texts = ["", *alphabet, *("".join(rng.choices(alphabet, k=12)) for _ in range(200))]
    assert evaluate(spark, to_json_string("text"), texts) == {
        text: json.dumps(text) for text in texts
    }
    audit_keys = evaluate(spark, audit_key("'bucket'", "text", "'v1'"), texts)
    assert audit_keys == {
        text: by_hand.build_audit_key("bucket", text, "v1") for text in texts
    }


def test_csv_parsing_matches_reference_parser_for_all_short_inputs(spark):
    texts = enumerate_strings('a,"\r\n', 6)
    records_expr = csv_text.records("text")
    all_complete_expr = (
        f"forall({records_expr}, record -> {csv_text.is_complete_record('record')})"
    )
    parsed_expr = f"if({all_complete_expr}, transform({records_expr}, record -> {csv_text.fields('record')}), null)"
    assert evaluate(spark, parsed_expr, texts) == {
        text: by_hand.csv_records(text) for text in texts
    }


def test_long_quoted_fields_do_not_overflow_the_stack(spark):
    text = '"' + 'say ""hi"",\n' * 50_000 + '",end'
    first_record_expr = f"get({csv_text.records('text')}, 0)"
    assert evaluate(spark, csv_text.fields(first_record_expr), [text])[text] == [
        'say "hi",\n' * 50_000,
        "end",
    ]
