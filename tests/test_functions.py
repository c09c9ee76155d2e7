"""Edge case tests for row-level rules. The malformed inputs are synthetic."""

import csv
import io
import math
import random

import pytest
from pyspark.sql import functions as F

from orderloom.functions import scalars
from orderloom.functions.csv_text import csv_fields, csv_records
from orderloom.functions.messages import decode_messages
from orderloom.schemas import EVENT
from tests.shops import parse_utc


def apply_rule(spark, rule, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"given {data_type}")
    return df.select(rule(F.col("given"))).toArrow().column(0).to_pylist()


def assert_rule_cases(spark, rule, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, apply_rule(spark, rule, cases, data_type))) == cases


def decode_values(spark, *values) -> list[dict]:
    rows = [(value.encode() if isinstance(value, str) else value,) for value in values]
    return (
        decode_messages(spark.createDataFrame(rows, "value binary"))
        .toArrow()
        .to_pylist()
    )


def assert_field_cases(spark, field: str, cases: dict) -> None:
    events = decode_values(
        spark, *(f'{{"{field}": {text}, "seller_id": "kept"}}' for text in cases)
    )
    assert {text: event[field] for text, event in zip(cases, events)} == cases
    assert all(event["readable"] and event["seller_id"] == "kept" for event in events)


def test_parse_score_returns_integer_part_of_plain_decimal(spark):
    valid = {
        "5": 5,
        " 4 ": 4,
        "4.9": 4,
        "-1.5": -1,
        "+3": 3,
        "007": 7,
        "2147483647": 2**31 - 1,
    }
    invalid = [
        "2147483648",
        "3,5",
        "4/5",
        "1e1",
        "4\n",
        "\t4",
        "NaN",
        "great",
        "-",
        "",
        "٤",
        None,
    ]
    assert_rule_cases(spark, scalars.parse_score, valid | dict.fromkeys(invalid))


def test_parse_time_requires_exact_format_and_valid_timestamp(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01",
    ]
    invalid += [
        "2024-1-1 0:00:00",
        "2024-01-01 00:00:00.5",
        " 2024-01-01 00:00:00",
        "",
        None,
    ]
    valid = {
        text: parse_utc(text) for text in ("2024-02-29 23:59:59", "1582-10-10 00:00:00")
    }
    assert_rule_cases(spark, scalars.parse_time, valid | dict.fromkeys(invalid))


def test_cents_round_halves_away_from_zero(spark):
    cases = {
        0.125: 13,
        -0.125: -13,
        19.99: 1999,
        1.005: 101,
        math.inf: None,
        math.nan: None,
    }
    assert_rule_cases(spark, scalars.cents, cases, "double")


def test_daypart_boundaries(spark):
    cases = {
        0: "Dawn",
        6: "Dawn",
        7: "Morning",
        12: "Morning",
        13: "Afternoon",
        18: "Afternoon",
    }
    assert_rule_cases(
        spark, scalars.daypart, cases | {19: "Night", 23: "Night", None: None}, "int"
    )


def test_fold_text_only_lowercases_and_strips_combining_marks(spark):
    cases = {
        "TARVENÓ": "tarveno",
        "tarveno\u0301 ": "tarveno ",
        "Łódź": "łodz",
        "ﬁß": "ﬁß",
    }
    assert_rule_cases(spark, scalars.fold_text, cases | {"İ": "i", "": "", None: None})


def test_only_a_single_well_formed_json_object_is_readable(spark):
    invalid = [None, "", "ping", "42", "null", "NaN", "[]", '[{"order_id": "a"}]']
    invalid += ['{"order_id": "a"', '{"order_id": "a"} x', '{"order_id": "a"}{}']
    invalid += ['{"order_id": "a"},{}', "{},{}]", "{}]"]
    invalid += [
        "{'order_id': 'a'}",
        '{"order_id": "a",}',
        '{"price": Infinity}',
        '{"price": -NaN}',
    ]
    invalid += [b'{"order_id": "\xff"}', '{"order_id": "a", "gift": {"wrap": tru}}']
    for event in decode_values(spark, *invalid):
        assert event["readable"] is False, event["value"]
        assert [event[name] for name in EVENT.names] == [None] * 11

    valid = ["{}", ' \n{"order_id": "a"}\r\n', '{"gift": [NaN, {"price": NaN}]}']
    assert [event["readable"] for event in decode_values(spark, *valid)] == [True] * 3


def test_text_fields_are_preserved_verbatim(spark):
    missing = dict.fromkeys(["NaN", '"NaN"', "null"])
    preserved = {
        '" a "': " a ",
        '""': "",
        r'"say \"NaN\": NaN,"': 'say "NaN": NaN,',
        r'"ç"': "ç",
    }
    assert_field_cases(spark, "order_status", missing | preserved)


def test_order_item_id_normalizes_integer_representations(spark):
    valid = {
        "1": "1",
        "1.0": "1",
        '"1"': "1",
        "20": "20",
        "1e2": "100",
        "10000000.0": "10000000",
    }
    invalid = ["1.5", '"one"', '""', "true", "[1]", "NaN", "1e99"]
    assert_field_cases(spark, "order_item_id", valid | dict.fromkeys(invalid))


def test_amounts_must_be_json_numbers(spark):
    invalid = [
        '"12.5"',
        '"NaN"',
        '"Infinity"',
        '""',
        "NaN",
        "true",
        "[1]",
        '{"price": 1}',
    ]
    assert_field_cases(
        spark, "price", {"12.5": 12.5, "3": 3.0, "-1e1": -10.0} | dict.fromkeys(invalid)
    )


def test_only_exact_top_level_field_names_match(spark):
    note = 'N\\"' * 100_000
    text = f'{{"note": "{note}", "ORDER_ID": "a", "x": {{"price": 1}}, "y": NaN}}'
    (event,) = decode_values(spark, text)
    assert (event["readable"], event["order_id"], event["price"]) == (True, None, None)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_parsing_round_trips_csv_writer_output(spark, line_end):
    rng = random.Random(3)
    fragments = ["a", " ", ",", '"', "\n", "\r\n", "\\", "📦", ""]
    records = [
        [
            "".join(rng.choices(fragments, k=rng.randrange(4)))
            for _ in range(rng.randrange(2, 7))
        ]
        for _ in range(400)
    ]
    records.append(['long, "quoted"\n' * 20_000, "end"])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    (parsed,) = apply_rule(
        spark, lambda c: F.transform(csv_records(c), csv_fields), [buffer.getvalue()]
    )
    assert parsed == [[field or None for field in record] for record in records]


def test_csv_records_skip_byte_order_mark_and_empty_lines(spark):
    cases = {
        "\ufeff\r\nh\n\na\r\n\r\nb": ["h", "a", "b"],
        '\ufeff"h\n"': ['"h\n"'],
        "": [],
    }
    assert_rule_cases(
        spark, csv_records, cases | {"a\rb\n": ["a\rb"], '5" nail\nb': ['5" nail', "b"]}
    )
