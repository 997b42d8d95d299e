"""JSON canonicalisation and JSON Schema validation as column expressions on Spark's variant type."""

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.rows import let

# JSON Schema keywords that do not constrain a value.
_ANNOTATION_KEYWORDS = {
    *("$schema", "$id", "$comment", "$defs", "definitions", "title", "description"),
    *("default", "examples", "format", "deprecated", "readOnly", "writeOnly"),
}
# Maps each limit keyword to the JSON type it applies to and the comparison that detects a violation.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
    "minProperties": ("object", operator.lt),
    "maxProperties": ("object", operator.gt),
}
# Maps each JSON type to the corresponding Spark variant type names.
_VARIANT_TYPES = {
    "object": ["OBJECT"],
    "array": ["ARRAY"],
    "string": ["STRING"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "null": ["VOID"],
}
# A number is parsed as a double only if it has an exponent or exceeds the maximum decimal precision.
_POSSIBLE_DOUBLE_PATTERN = r"\d[eE]|[\d.]{38}"


def parse_canonical_object(text: Column) -> Column:
    """Parse a single JSON object into a variant that ``to_json`` serialises in canonical form.

    Canonical form has sorted keys, no whitespace and normalised numbers and escapes at every depth.
    Returns null for any other input, and for objects with duplicate keys or infinite numbers.
    """

    # The parser ignores trailing content, so wrap the text in an array followed by its own hash, a
    # sentinel it cannot contain. The text is a single value if the sentinel is the second element.
    def parse_single_value(sentinel: Column) -> Column:
        def unwrap(wrapped: Column) -> Column:
            is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == sentinel
            return F.when(
                is_single_value, F.try_variant_get(wrapped, "$[0]", "variant")
            )

        wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
        return let(F.try_parse_json(wrapped), unwrap)

    def reparse(serialised: Column) -> Column:
        # A number that overflows a double is serialised as "Infinity".
        count_before, count_after = (
            F.regexp_count(col, F.lit("Infinity")) for col in (text, serialised)
        )
        return F.when(count_before == count_after, F.try_parse_json(serialised))

    def normalise_numbers(value: Column) -> Column:
        # A round trip through JSON gives 1e2 and 100 the same representation.
        reparsed = let(F.to_json(value), reparse)
        return F.when(text.rlike(_POSSIBLE_DOUBLE_PATTERN), reparsed).otherwise(value)

    return F.when(
        text.rlike(r"\A\s*\{"),
        let(let(F.md5(text), parse_single_value), normalise_numbers),
    )


def find_schema_violations(value: Column, schema: Mapping | bool) -> Column:
    """Return a variant's schema violations as ``<path>: <keyword>`` strings; empty for a SQL null.

    Raises:
        ValueError: The schema uses an unsupported keyword, such as ``if``, or a recursive or
            external ``$ref``.
    """
    return _collect_violations(value, _resolve_refs(schema, schema), F.lit("$"))


def _resolve_refs(
    schema: Mapping | bool, root: Mapping, ref_stack: tuple[str, ...] = ()
) -> Mapping | bool:
    """Return the schema with each ``$ref`` pointer replaced by the subschema it references."""

    def dereference(pointer: str) -> Mapping | bool:
        if pointer in ref_stack or not pointer.startswith("#/"):
            raise ValueError(
                f"The recursive or external reference {pointer} is not supported."
            )
        tokens = [
            token.replace("~1", "/").replace("~0", "~")
            for token in pointer.split("/")[1:]
        ]
        return _resolve_refs(
            reduce(operator.getitem, tokens, root), root, (*ref_stack, pointer)
        )

    def resolve_keyword(keyword: str, rule: object) -> object:
        if keyword in ("items", "additionalProperties", "not"):
            return _resolve_refs(rule, root, ref_stack)
        if keyword in ("allOf", "anyOf", "oneOf"):
            return [_resolve_refs(subschema, root, ref_stack) for subschema in rule]
        if keyword == "properties":
            return {
                name: _resolve_refs(subschema, root, ref_stack)
                for name, subschema in rule.items()
            }
        return dereference(rule) if keyword == "$ref" else rule

    if isinstance(schema, bool):
        return schema
    return {keyword: resolve_keyword(keyword, rule) for keyword, rule in schema.items()}


def _collect_violations(value: Column, schema: Mapping | bool, path: Column) -> Column:
    empty_array = F.array().cast("array<string>")

    def check_keywords(node: Column) -> Column:
        violations = [
            result
            for keyword in schema
            for result in _check_keyword(node, schema, keyword, path)
        ]
        return F.concat(empty_array, *violations)

    def validate(variant: Column) -> Column:
        if isinstance(schema, bool):
            violations = _violation_if(F.lit(not schema), path, "not allowed")
        else:
            violations = let(_unpack_variant(variant), check_keywords)
        return F.when(variant.isNotNull(), violations).otherwise(empty_array)

    return let(value, validate)


def _unpack_variant(variant: Column) -> Column:
    """Return a struct of the ``variant``, its type name (``kind``) and, for objects, its ``fields``."""

    def build_struct(fields: Column) -> Column:
        type_name = F.regexp_extract(F.schema_of_variant(variant), "[A-Z]+", 0)
        kind = F.when(fields.isNotNull(), "OBJECT").otherwise(type_name)
        return F.struct(
            variant.alias("variant"), kind.alias("kind"), fields.alias("fields")
        )

    return let(F.try_variant_get(variant, "$", "map<string, variant>"), build_struct)


def _violation_if(condition: Column, path: Column, keyword: str) -> Column:
    return F.when(condition, F.array(F.concat(path, F.lit(f": {keyword}")))).otherwise(
        F.array()
    )


def _is_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _is_json_type(value, "number") & (
            _cast_variant(value, "number", "double") % 1 == 0
        )
    return value["kind"].isin(_VARIANT_TYPES[json_type])


def _cast_variant(value: Column, json_type: str, sql_type: str) -> Column:
    return F.when(
        _is_json_type(value, json_type),
        F.try_variant_get(value["variant"], "$", sql_type),
    )


def _magnitude(value: Column, json_type: str) -> Column:
    if json_type == "string":
        return F.length(_cast_variant(value, json_type, "string"))
    if json_type == "object":
        return F.array_size(F.map_keys(value["fields"]))
    if json_type == "array":
        return F.array_size(_cast_variant(value, json_type, "array<variant>"))
    return _cast_variant(value, json_type, "double")


def _equals_constant(value: Column, constant: object) -> Column:
    if isinstance(constant, int | float) and not isinstance(constant, bool):
        return _magnitude(value, "number").eqNullSafe(float(constant))
    if isinstance(constant, str):
        return _cast_variant(value, "string", "string").eqNullSafe(constant)
    return F.to_json(value["variant"]) == F.to_json(
        F.parse_json(F.lit(json.dumps(constant)))
    )


def _check_keyword(
    value: Column, schema: Mapping, keyword: str, path: Column
) -> Iterator[Column]:
    """Yield the violation arrays for one schema keyword, given a struct from `_unpack_variant`."""
    rule, fields = schema[keyword], value["fields"]

    def child_path(name: Column | str) -> Column:
        return F.concat(path, F.lit("."), F.lit(name))

    def is_valid(subschema: Mapping | bool) -> Column:
        return F.size(_collect_violations(value["variant"], subschema, path)) == 0

    if keyword == "type":
        matches = [
            _is_json_type(value, json_type)
            for json_type in ([rule] if isinstance(rule, str) else rule)
        ]
        yield _violation_if(~reduce(operator.or_, matches), path, keyword)
    elif keyword in ("enum", "const"):
        matches = [
            _equals_constant(value, constant)
            for constant in (rule if keyword == "enum" else [rule])
        ]
        yield _violation_if(~reduce(operator.or_, matches, F.lit(False)), path, keyword)
    elif keyword in ("allOf", "$ref"):
        subschemas = rule if keyword == "allOf" else [rule]
        yield from (
            _collect_violations(value["variant"], subschema, path)
            for subschema in subschemas
        )
    elif keyword == "anyOf":
        yield _violation_if(~reduce(operator.or_, map(is_valid, rule)), path, keyword)
    elif keyword == "oneOf":
        yield _violation_if(
            sum(is_valid(subschema).cast("int") for subschema in rule) != 1,
            path,
            keyword,
        )
    elif keyword == "not":
        yield _violation_if(is_valid(rule), path, keyword)
    elif keyword == "uniqueItems":
        items = F.transform(
            _cast_variant(value, "array", "array<variant>"),
            lambda item: F.to_json(item),
        )
        has_duplicates = F.array_size(F.array_distinct(items)) < _magnitude(
            value, "array"
        )
        yield _violation_if(F.lit(rule) & has_duplicates, path, keyword)
    elif keyword in _LIMIT_KEYWORDS:
        json_type, violates_limit = _LIMIT_KEYWORDS[keyword]
        yield _violation_if(
            violates_limit(_magnitude(value, json_type), rule), path, keyword
        )
    elif keyword == "pattern":
        yield _violation_if(
            ~_cast_variant(value, "string", "string").rlike(rule), path, keyword
        )
    elif keyword == "required":
        yield from (
            _violation_if(~F.map_contains_key(fields, name), child_path(name), keyword)
            for name in rule
        )
    elif keyword == "properties":
        yield from (
            _collect_violations(fields[name], subschema, child_path(name))
            for name, subschema in rule.items()
        )
    elif keyword == "additionalProperties":
        extra_keys = F.filter(
            F.map_keys(fields), lambda k: ~k.isin(*schema.get("properties", {}))
        )
        violations = F.transform(
            extra_keys,
            lambda name: _collect_violations(fields[name], rule, child_path(name)),
        )
        yield F.coalesce(F.flatten(violations), F.array())
    elif keyword == "items":
        violations = F.transform(
            _cast_variant(value, "array", "array<variant>"),
            lambda item, index: _collect_violations(
                item, rule, F.printf(F.lit("%s[%d]"), path, index)
            ),
        )
        yield F.coalesce(F.flatten(violations), F.array())
    elif keyword not in _ANNOTATION_KEYWORDS:
        raise ValueError(f"The schema keyword {keyword} is not supported.")
