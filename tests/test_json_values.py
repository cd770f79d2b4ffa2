"""Fuzz tests comparing the strict JSON parser with Python's on randomly corrupted input."""

import json
import random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DoubleType, LongType, MapType, StructType

from tallymill.functions.json_values import parse_strict
from tests.support import make_dataframe

# Parseable seed inputs for the fuzzer, keyed by DDL schema.
CASES_BY_SCHEMA = {
    "id string, size double, tags map<string,string>": [
        '{"id":"17","size":2.5,"tags":{"a":"1","size":"true"}}',
        '{"size": 1e2, "other": [{"id": 1}], "tags": {"a": null}, "id": "x\\":\\u0031"} tail',
    ],
    "name string, cents bigint, steps array<struct<size:double,cents:bigint,name:string>>": [
        '{"name":"5","cents":-3,"steps":[{"size":1.5,"cents":10,"name":"1"},null,{}]}',
        '{"steps": [{"cents": 9223372036854775807, "size": null}], "name": "n", "steps": []}',
    ],
}
JSON_FRAGMENTS = [
    *'{}[]":, \\\n\t015-.e~',
    "",
    "",
    "null",
    "true",
    '""',
    '"size":',
    '"id":1,',
    ',"a":2',
]


def corrupt_json(rng, text):
    for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
        start = rng.randrange(len(text))
        if rng.random() < 0.25:
            text = text[:start] + text[start:].replace('"', "", 2)
        else:
            text = (
                text[:start]
                + rng.choice(JSON_FRAGMENTS)
                + text[start + rng.choice([0, 0, 1, 3]) :]
            )
    return text


def convert_to_spark_type(value, data_type):
    """Convert a JSON value to the given Spark type, raising ValueError on a mismatch."""
    if value is None:
        return None
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: convert_to_spark_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, MapType) and isinstance(value, dict):
        return {
            key: convert_to_spark_type(item, data_type.valueType)
            for key, item in value.items()
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [convert_to_spark_type(item, data_type.elementType) for item in value]
    if isinstance(data_type, DoubleType) and type(value) in (int, float):
        return float(value)
    if (
        isinstance(data_type, LongType)
        and type(value) is int
        and -(2**63) <= value < 2**63
    ):
        return value
    if data_type.typeName() == "string" and isinstance(value, str):
        return value
    raise ValueError(value)


def reference_parse(text, struct_type):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value, _ = json.JSONDecoder(parse_constant=reject_constant).raw_decode(
            text.lstrip(" \t\n")
        )
        return convert_to_spark_type(value, struct_type)
    except ValueError:
        return None


@pytest.mark.parametrize("schema", CASES_BY_SCHEMA)
def test_parse_strict_matches_python_on_corrupted_json(spark, schema):
    rng = random.Random(0)
    struct_type = StructType.fromDDL(schema)
    texts = {
        corrupt_json(rng, rng.choice(CASES_BY_SCHEMA[schema])) for _ in range(20_000)
    }
    parsed_df = make_dataframe(
        spark, "text string", [(text,) for text in texts]
    ).select("text", parse_strict(col("text"), struct_type))
    results = {
        text: row and convert_to_spark_type(row.asDict(True), struct_type)
        for text, row in parsed_df.collect()
    }
    mismatches = [
        text for text in texts if results[text] != reference_parse(text, struct_type)
    ]
    assert not mismatches
    assert 0.1 < sum(row is not None for row in results.values()) / len(texts) < 0.9
