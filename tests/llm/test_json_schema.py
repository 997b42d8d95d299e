"""Tests for JSON Schema references and composition keywords. All schemas are synthetic."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.json_schema import find_schema_violations
from tests.support import frame, collect_tuples


def test_validates_refs_and_composition_keywords(spark):
    size_ref = {"$ref": "#/$defs/a~1size"}
    schema = {
        "$defs": {
            "a/size": {"minimum": 0},
            "box": {"properties": {"w": size_ref}, "minProperties": 1},
        },
        "maxProperties": 3,
        "properties": {
            "boxes": {"items": {"$ref": "#/$defs/box"}, "uniqueItems": True},
            "one": {"oneOf": [{"type": "integer"}, size_ref]},
            "$ref": {"allOf": [size_ref, {"not": {"const": 3}}]},
        },
    }
    expected = {
        '{"boxes": [{"w": 1}, {"w": 2}], "one": 0.5, "$ref": 2}': [],
        '{"boxes": [{"w": -1}, {}]}': [
            "$.boxes[0].w: minimum",
            "$.boxes[1]: minProperties",
        ],
        '{"boxes": [{"w": 1, "h": 2}, {"h": 2.0, "w": 1}]}': ["$.boxes: uniqueItems"],
        '{"boxes": 7, "one": 1, "$ref": 3}': ["$.one: oneOf", "$.$ref: not"],
        '{"one": -0.5, "$ref": -1}': ["$.one: oneOf", "$.$ref: minimum"],
        '{"a": 1, "b": 2, "c": 3, "one": -1}': ["$: maxProperties"],
    }
    json_df = frame(spark, [(text,) for text in expected], "text string")
    assert (
        dict(
            collect_tuples(
                json_df.select(
                    "text", find_schema_violations(F.parse_json("text"), schema)
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "schema",
    [
        {
            "$defs": {"tree": {"items": {"$ref": "#/$defs/tree"}}},
            "$ref": "#/$defs/tree",
        },
        {"$ref": "https://example.com/schema"},
        {"if": True},
    ],
)
def test_unsupported_schema_raises(spark, schema):
    with pytest.raises(ValueError, match="not supported"):
        find_schema_violations(F.parse_json(F.lit("{}")), schema)
