"""Fuzz-test the validation and type handling of the JSON expressions against Python's parser."""

import random

from floodsift.functions import strict_json
from floodsift.sources.tables import create_local_dataframe
from tests.support.compare import assert_rows_equal
from tests.support.plain_requests import parse_json_object

# Synthetic JSON objects and the fragments that the fuzz test splices into them.
SEED_DOCUMENTS = [
    '{"a": -1.5e3, "b": [1, NaN, "x", {"a": null}], "c": "say \\"a\\": null"}',
    '{"b":{"a":-Infinity},"a":"\\u00e9\\\\ :1"}',
    ' {\n"a" : null , "\\u0061":true}\t',
    '{"a":Infinity}',
    '{"n":"","a":0}',
]
FRAGMENTS = [
    *"{}[]\",:\\-+.eE01 \n/*'$nNI",
    "null",
    "NaN",
    "true",
    '"a"',
    '"a":',
    "",
    "\x0c",
    "\x00",
    "é",
]


def test_randomly_mutated_objects(spark):
    rng = random.Random(2)
    documents = set(SEED_DOCUMENTS)
    while len(documents) < 20_000:
        text = rng.choice(SEED_DOCUMENTS)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(FRAGMENTS)
                + text[offset + rng.choice([0, 0, 1, 3]) :]
            )
        documents.add(text)
    assert_matches_python_json(spark, documents)


def test_json_injection_cannot_escape_wrapper(spark):
    sentinel = '{"edge of text": "reached"}'
    injection_payloads = [
        f'{{}}{closing}], "{name}": [{opening}{{"a": 1}}'
        for name in ("items", "\\u0069tems", "damage", "other")
        for closing in ("", f", {sentinel}")
        for opening in ("", "{}, ", f"{sentinel}, ")
    ]
    assert_matches_python_json(
        spark,
        {
            *injection_payloads,
            f'{{"a": 1}}, {sentinel}',
            f'{{"a": 1}}, {sentinel}]}}',
            sentinel,
        },
    )


def test_long_numbers_and_deeply_nested_ignored_members(spark):
    numbers = ["9" * 1_001, "-" + "9" * 1_200, "0." + "3" * 1_500, "9" * 1_001 + ".5"]
    ignored_values = [
        *numbers,
        "[" * 1_100 + "]" * 1_100,
        '{"b":' * 1_100 + "1" + "}" * 1_100,
        "[" * 1_100 + "]" * 1_099,
    ]
    documents = {f'{{"a": {number}}}' for number in numbers} | {
        f'{{"b": {value}, "a": 2}}' for value in ignored_values
    }
    assert_matches_python_json(spark, documents)


def assert_matches_python_json(spark, documents: set[str]) -> None:
    expected = []
    for text in documents:
        parsed = parse_json_object(text)
        value = (parsed or {}).get("a")
        typed_values = {
            value_type.__name__: value if isinstance(value, value_type) else None
            for value_type in (str, float, bool)
        }
        expected.append(
            {
                "text": text,
                "is_object": parsed is not None,
                "is_present": "a" in (parsed or {}),
            }
            | typed_values
        )

    value = strict_json.member("parsed", "a")
    result_df = (
        create_local_dataframe(spark, [(text,) for text in documents], "text STRING")
        .repartition(8)
        .selectExpr("text", f"{strict_json.parse_object('text', ['a'])} AS parsed")
        .selectExpr(
            "text",
            "parsed IS NOT NULL AS is_object",
            f"{value} IS NOT NULL AS is_present",
            f"{strict_json.as_string(value)} AS str",
            f"{strict_json.as_number(value)} AS float",
            f"{strict_json.as_boolean(value)} AS bool",
        )
    )
    assert_rows_equal(result_df, expected)
