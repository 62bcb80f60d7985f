"""Canonical JSON and schema validation tests using a Python reference and hand-written cases."""

import json
import random

from pyspark.sql import functions as F

from rollbook.llm.canonical_json import parse_canonical
from rollbook.llm.corpus import write_step
from rollbook.llm.json_schema import (
    VALIDATED_KEYWORDS,
    find_invalid_patterns,
    violations,
)
from tests.llm.plain_json import (
    SCHEMA,
    reference_violations,
    random_schema,
    random_value,
)
from tests.llm.samples import table


def collect_violations(spark, cases):
    """Return the schema violations for each (JSON text, schema) pair, in input order."""
    rows = [(i, text, json.dumps(schema)) for i, (text, schema) in enumerate(cases)]
    input_df = table(spark, rows, "at int, value string, schema string")
    canonical_cols = {
        name: F.to_json(parse_canonical(F.col(name))) for name in ("value", "schema")
    }
    rows, (value, schema) = write_step(input_df.withColumns(canonical_cols)), map(
        F.parse_json, canonical_cols
    )
    violations_col = violations(value, schema, find_invalid_patterns(rows, schema))
    return [errors for _, errors in sorted(rows.select("at", violations_col).collect())]


def test_equal_numbers_share_canonical_form(spark):
    inputs_by_form = {
        "100": ["100", "100.0", "1e2", "1E+2", "0.001e5", "1000e-1", "100." + "0" * 50],
        "0": ["0", "-0", "-0.0", "0e99999999999", "-0E3"],
        "-0.00125": ["-1.25e-3", "-0.001250"],
        "12.5": ["1.25e1", "125e-1"],
        "9007199254740993": ["9007199254740993", "9.007199254740993e15"],
        "1.0E40": ["1e40", "1" + "0" * 40],
        '{"1e2":["2e1 \\" 3e1",10]}': ['{"1e2": ["2e1 \\" 3e1", 1e1]}'],
        None: ["1e999", "[1e-999]", "01e1", "1 2", "{}]", '{"a": 1, "a": 2}', ""],
    }
    expected = {text: form for form, texts in inputs_by_form.items() for text in texts}
    df = table(spark, zip(expected), "text string")
    assert (
        dict(df.select("text", F.to_json(parse_canonical(df.text))).collect())
        == expected
    )


def test_schema_rules(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "unit": 1, "stops": [{"at": null}]}': [],
        '{"city": "Oslo", "days": null, "unit": 1e0}': [],
        '{"days": 1.5, "more": 1}': [
            "$.city: required",
            "$.days: type",
            "$.more: not allowed",
        ],
        '{"city": "", "days": 0}': ["$.city: minLength", "$.days: minimum"],
        '{"city": "Bergen", "days": 10}': ["$.city: maxLength", "$.days: maximum"],
        '{"city": 5, "days": "5", "unit": "1"}': [
            "$.city: type",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"city": "a", "stops": [{}, 1, {"at": 1}]}': [
            "$.stops: maxItems",
            "$.stops[0].at: required",
            "$.stops[1]: type",
        ],
        "[]": ["$: type"],
    }
    assert collect_violations(spark, [(text, SCHEMA) for text in cases]) == list(
        cases.values()
    )


def test_validation_matches_reference_on_random_values_and_schemas(spark):
    rng, cases = random.Random(1), []
    tree_schema = {"type": ["array", "number"], "items": {"$ref": "#/$defs/tree"}}
    for _ in range(3000):
        definitions = {"part": random_schema(rng, refs=()), "tree": tree_schema}
        cases.append(
            (
                random_value(rng, 3),
                {"allOf": [random_schema(rng)], "$defs": definitions},
            )
        )
    actual = collect_violations(
        spark, [(json.dumps(value), schema) for value, schema in cases]
    )
    for errors, case in zip(actual, cases):
        assert sorted(errors) == sorted(reference_violations(*case)), case
    reported_keywords = {
        error.rpartition(" ")[2] for errors in actual for error in errors
    }
    applicators = {
        "$ref",
        "allOf",
        "items",
        "prefixItems",
        "properties",
        "additionalProperties",
    }
    assert set(VALIDATED_KEYWORDS) - reported_keywords == applicators


def test_follows_deeply_recursive_refs_and_reports_unchecked_keywords(spark):
    cyclic_schema = {
        "$ref": "#/$defs/a~1b",
        "$defs": {"a/b": {"anyOf": [{"$ref": "#"}]}},
    }
    cases = [
        ("[" * 200 + "1" + "]" * 200, {"type": "array", "items": {"$ref": "#"}}),
        ("1", cyclic_schema),
        ("1", {"$ref": "other.json#/a"}),
        ('"a"', {"pattern": "(", "format": "date"}),
        ('{"a": 1}', {"properties": {"a": {"anyOf": [{"multipleOf": 2}]}}}),
        ("1", {"minimum": 1, "exclusiveMinimum": True}),
    ]
    assert collect_violations(spark, cases) == [
        ["$" + "[0]" * 200 + ": type"],
        ["$: unchecked $ref"],
        ["$: unchecked $ref"],
        ["$: unchecked pattern"],
        ["$.a: unchecked multipleOf"],
        ["$: exclusiveMinimum"],
    ]
