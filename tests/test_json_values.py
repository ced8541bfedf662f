"""Tests for JSON parsing. The malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from placeloom.functions.json_values import JsonValue, with_parsed_json
from tests.builders import make_df

VALUE = JsonValue.parsed("value")


def evaluate_column(spark, texts, column):
    df = make_df(spark, "n int, text string", enumerate(texts))
    parsed_df = with_parsed_json(df, "value", F.col("text"))
    return [result for _, result in sorted(parsed_df.select("n", column).collect())]


def parse_json_strict(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text, parse_int=str, parse_float=str, parse_constant=reject_constant
    )


def is_valid(text):
    try:
        parse_json_strict(text)
    except ValueError:
        return False
    return True


def test_requires_exactly_one_valid_json_value(spark):
    valid = ["{}", ' {"a": 1}\r', "null", "42", "[1]", '{"a":1,"a":2}', '{"a":"1.0,"}']
    invalid = [
        *(
            "",
            " ",
            '{"a":1',
            '{"a":1} junk',
            '{"a":1}{"b":2}',
            '{"a":1},{"b":2}',
            '{"a":1},',
        ),
        *(
            '{"a":1},7] junk',
            '{"a":1}]',
            "{'a':1}",
            '{"a":NaN}',
            '{"a":01.0}',
            "{1.0:2}",
        ),
        *('{"a":1.0,}', '{"a":1.}', '{"a":"tab\there"}'),
    ]
    actual = evaluate_column(spark, valid + invalid, F.isnotnull("value"))
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_validation_matches_python_on_fuzzed_json(spark):
    rng = random.Random(1)
    original = (
        '{"a": [1.50, -0, 2e3, "x\\"1.0,"], "b": {"c": null, "d": true}, "e": 10}'
    )
    texts = []
    for _ in range(3_000):
        offset = rng.randrange(len(original) + 1)
        inserted = rng.choice(["", *'{}[],:"\\0.-e1 '])
        texts.append(
            original[:offset] + inserted + original[offset + rng.randrange(3) :]
        )
    assert evaluate_column(spark, texts, F.isnotnull("value")) == list(
        map(is_valid, texts)
    )


@pytest.mark.parametrize("template", ['{"a":%s}', '{"z":"\\"1.0,", "a" : %s , "b":1}'])
def test_preserves_numeric_literals(spark, template):
    numbers = [
        *(
            "0",
            "-0",
            "7",
            "1000",
            "1000.0",
            "1.50",
            "0.0",
            "-0.0",
            "-0.5",
            "1e3",
            "1E+3",
            "2.5e-7",
        ),
        *(
            "0.0000001",
            "50.451125",
            "12345678.25",
            "9" * 18,
            "1" + "0" * 18,
            "1" + "0" * 45,
        ),
        "0." + "123456789" * 5,
    ]
    assert (
        evaluate_column(spark, [template % n for n in numbers], VALUE["a"].text())
        == numbers
    )


def test_parses_long_text_without_truncation(spark):
    remarks = 'a "quote", 1.0,\n' * 100_000
    text = json.dumps({"remarks": remarks, "a": 1000.0})
    assert evaluate_column(spark, [text], VALUE.member_texts()) == [
        {"a": "1000.0", "remarks": remarks}
    ]


def test_preserves_json_types_alongside_scientific_notation(spark):
    json_types = {
        **{
            "1.0": "number",
            "7": "number",
            '"1.0"': "string",
            '"{}"': "string",
            '""': "string",
        },
        **{
            "true": "boolean",
            "null": "null",
            "[]": "array",
            "[1]": "array",
            "{}": "object",
        },
    }
    texts = [f'{{"a":{value},"b":1e3}}' for value in json_types] + ["{}"]
    assert evaluate_column(spark, texts, VALUE["a"].kind()) == [
        *json_types.values(),
        None,
    ]


def test_serializes_containers_as_compact_json(spark):
    text = '{"a": {"y": [1.50, "2.0"], "x": "é"}}'
    assert evaluate_column(spark, [text], VALUE["a"].text()) == [
        '{"x":"é","y":[1.50,"2.0"]}'
    ]


def test_key_lookup_matches_exactly_and_uses_last_duplicate(spark):
    text = '{"zip": 1, "ZIP": 2, "a.b": 3, "it\'s \\"x\\"?": 4, "zip": 5}'
    values = F.array(
        *(VALUE[key].text() for key in ("zip", "ZIP", "Zip", "a.b", 'it\'s "x"?'))
    )
    assert evaluate_column(spark, [text], values) == [["5", "2", None, "3", "4"]]


def test_strings_filters_out_non_string_elements(spark):
    texts = ['["a", 7, "7", 1.0, null, true, ["b"], {"c": 1}, ""]', '"a"', "[]"]
    assert evaluate_column(spark, texts, VALUE.strings()) == [["a", "7", ""], None, []]
