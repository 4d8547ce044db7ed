"""Edge-case tests for column expressions. All malformed inputs are synthetic."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array_size, col, get, lit

from cohortlab.functions import dates, dayparts, labels, numeric, payloads


@pytest.fixture
def check(spark):
    """Assert that an expression on column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
        results = [row[0] for row in df.select(expression).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_json_string_fields_returns_null_for_truncated_payloads(check):
    payload = json.dumps({"plan": "per_km", "more": [1, {"a": "b"}], "n": 2.5})
    cases = {payload[:length]: None for length in range(len(payload))}
    check(
        payloads.json_string_fields("x", "plan")["plan"], {**cases, payload: "per_km"}
    )


def test_json_string_fields_distinguishes_empty_from_missing(check):
    cases = {
        '{"a":""}': "",
        '{"A":"x"}': None,
        '{"a":null}': None,
        '{"a":7}': "7",
        None: None,
    }
    check(payloads.json_string_fields("x", "a")["a"], cases)


def test_is_json_object_requires_single_well_formed_object(check):
    valid = ["{}", '{"a":"b","c":-1.5}', ' {"a": [1]} ', r'{"a":"\"ö\""}']
    invalid = [
        '{"a":1}}',
        '{"a":1} x',
        "{'a':1}",
        '{"a":01}',
        '{"a":"\n"}',
        "[{}]",
        "3",
        "",
        None,
    ]
    check(
        payloads.is_json_object("x"), {text: text in valid for text in valid + invalid}
    )


def test_json_with_trailing_content_parses_to_null(check):
    suffixes = [
        ',"x":1',
        "}] junk",
        "}",
        ',"":{"plan":"b"}',
        ',"x":null}',
        "]",
        " {}",
        ",",
    ]
    check(
        payloads.json_string_fields("x", "plan")["plan"],
        {'{"plan":"a"}' + suffix: None for suffix in suffixes},
    )
    check(
        payloads.first_json_number("x"),
        {"[-300]" + suffix: None for suffix in suffixes},
    )


def test_json_validation_matches_strict_parser_on_fuzzed_payloads(check):
    def try_parse_json(text: str) -> object:
        try:
            return json.loads(text)
        except ValueError:
            return None

    rng, texts = random.Random(0), set()
    corpus = [
        '{"_":"a","n":[1.5,{"k":null}],"t":true}',
        '[{"n":1,"k":"a"},{"n":-2e3},"s",[0]]',
    ]
    fuzz_tokens = [*'{}[],:"\\ \n-.0ex', "}]", ',"x":1', "null", '"_"']
    while len(texts) < 4_000:
        text = rng.choice(corpus)
        start = rng.choice([len(text), rng.randrange(len(text))])
        insertion = "".join(rng.choices(fuzz_tokens, k=rng.randint(0, 3)))
        texts.add(
            text[:start] + insertion + text[start + rng.choice([0, 0, 1, 2, 99]) :]
        )
    values = {text: try_parse_json(text) for text in texts}
    lengths = {
        text: len(v) if isinstance(v, list) else None for text, v in values.items()
    }
    check(
        payloads.is_json_object("x"),
        {text: isinstance(v, dict) for text, v in values.items()},
    )
    check(payloads.json_length("x"), lengths)
    check(array_size(payloads.json_records("x", "n: double")), lengths)


def test_is_json_object_validates_large_payloads(check):
    payload = json.dumps(
        {str(i): "x" * 20 for i in range(20_000)}, separators=(",", ":")
    )
    check(payloads.is_json_object("x"), {payload: True, payload[:-1]: False})


def test_json_number_parses_compact_and_non_compact_payloads(check):
    numbers = {
        '{"v":840.5}': 840.5,
        '{"v":-3}': -3.0,
        '{"u":1, "v": 2}': 2.0,
        '{"v":1e2}': 100.0,
    }
    invalid = ['{"v":"8"}', '{"v":true}', '{"v":NaN}', '{"v":08}', '{"v":8', "{}", None]
    check(payloads.json_number("x", "v"), {**numbers, **dict.fromkeys(invalid)})


def test_json_array_parsing_preserves_length_and_positions(check):
    cases = {
        "[]": [],
        '[{"n":1.5},{},3,{"n":"x"}]': [1.5, None, None, None],
        '{"n":1}': None,
    }
    quoted = {r'["{\"n\":1}",{"n":2}]': [None, 2.0]}
    check(payloads.json_records("x", "n: double")["n"], cases | quoted)
    check(
        payloads.json_length("x"),
        {"[]": 0, '[{"a":"}"},2]': 2, "[1,": None, "{}": None},
    )


def test_first_json_number_requires_numeric_first_element(check):
    cases = {
        "[-250.5,1]": -250.5,
        '[1,"x"]': 1.0,
        '["1"]': None,
        "[null,1]": None,
        "[1,2": None,
    }
    check(payloads.first_json_number("x"), {**cases, "[]": None})


def test_incomplete_or_invalid_dates_and_timestamps_parse_to_null(check):
    invalid = dict.fromkeys(["2025023", "20250230", "20250203 ", "2025-02-03", ""])
    check(dates.parse_compact_date("x"), {"20240229": date(2024, 2, 29), **invalid})
    invalid = dict.fromkeys(
        ["2025-03-09 24:00:00", "2025-03-09", "0000-00-00 00:00:00", ""]
    )
    check(
        dates.parse_timestamp("x"),
        {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30), **invalid},
    )


def test_week_labels_use_iso_year(check):
    cases = {
        date(2024, 12, 29): "2024-52",
        date(2024, 12, 30): "2025-01",
        date(2021, 1, 3): "2020-53",
    }
    check(dates.period_label("x", "week"), cases, "date")
    with pytest.raises(ValueError, match="unknown grain"):
        dates.period_label("x", "year")


def test_time_bucket_start_floors_timestamps(check):
    check(
        dates.time_bucket_start("x", 1000),
        {-1: -1000, 0: 0, 999: 0, 1000: 1000},
        "long",
    )


def test_night_daypart_spans_midnight(check):
    daypart_name = get(lit(list(dayparts.DAYPARTS)), dayparts.daypart("x"))
    cases = {
        1: "night",
        2: "overnight",
        5: "overnight",
        6: "morning",
        20: "evening",
        21: "night",
    }
    check(daypart_name, {**cases, -1: None, 24: None, None: None}, "int")
    check(dayparts.parse_hour("x"), {"0645": 6, "645": None, "06:45": None, "": None})


def test_half_even_ratio_rounds_ties_to_even(check):
    cases = {203: 1.02, 205: 1.02, 207: 1.04, 1: 0.0, 3: 0.02}
    check(numeric.half_even_ratio("x", lit(200)), cases, "long")


def test_safe_divide_returns_null_for_zero_divisor(check):
    check(numeric.safe_divide(lit(1), "x"), {0: None, 4: 0.25, None: None}, "long")


def test_to_number_returns_null_for_invalid_or_non_finite_input(check):
    invalid = dict.fromkeys(["n/a", "", "NaN", "-Infinity", "12d"])
    check(numeric.to_number("x"), {"600.4": 600.4, "-3": -3.0, **invalid})


def test_format_decimal_strips_only_trailing_fractional_zeros(check):
    cases = {
        "20.00": "20",
        "100.00": "100",
        "12.50": "12.5",
        "0.05": "0.05",
        "-3.00": "-3",
    }
    check(
        numeric.format_decimal("x"),
        {Decimal(k): v for k, v in cases.items()},
        "decimal(12,2)",
    )


def test_recode_can_swap_labels(check):
    swapped = labels.recode("x", {"a": "b", "b": "a"}, col("x"))
    check(swapped, {"a": "b", "b": "a", "c": "c", None: None})


def test_like_any_treats_underscore_as_single_character_wildcard(check):
    cases = {
        "subs offer": True,
        "x_subs_offer": True,
        "subsoffer": False,
        "Subs_Offer": False,
    }
    check(labels.like_any("x", ["%subs_offer%", "other"]), cases)
