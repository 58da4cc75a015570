"""Strict JSON parsing, canonicalization and JSON Schema validation, implemented as column expressions."""

import json
import operator
from collections.abc import Iterator, Mapping
from decimal import Decimal
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possible first characters of a serialized value, by JSON type.
FIRST_CHARACTERS = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}
# Range and size keywords, mapped to the type they apply to and the comparison that detects a violation.
LIMITS = {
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
# Keywords grouped by what they take: a literal, a single schema, a list of schemas or a map of schemas.
ASSERTIONS = {
    "type",
    "enum",
    "const",
    "pattern",
    "multipleOf",
    "uniqueItems",
    "required",
    "dependentRequired",
    *LIMITS,
}
SINGLE_SCHEMA_KEYWORDS = {
    "not",
    "if",
    "then",
    "else",
    "items",
    "contains",
    "additionalProperties",
    "propertyNames",
}
SCHEMA_LIST_KEYWORDS = {"allOf", "anyOf", "oneOf", "prefixItems"}
SCHEMA_MAP_KEYWORDS = {"properties", "patternProperties"}
# Keywords that do not affect validation on their own.
ANNOTATIONS = {
    *(
        "$schema",
        "$comment",
        "$defs",
        "definitions",
        "title",
        "description",
        "default",
        "examples",
        "format",
    ),
    *("deprecated", "readOnly", "writeOnly", "discriminator"),
}

Schema = Mapping[str, object] | bool


def parse_json_strict(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is a single JSON value with no duplicate keys."""
    # Spark ignores trailing content after a value. No trailing content can be valid inside both wrappers.
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(
        in_array.isNotNull(), F.try_variant_get(in_object, "$.value", "variant")
    )


def canonicalize(value: Column) -> Column:
    """Normalize ``value`` so that ``to_json`` emits sorted keys, no whitespace, and 100 for both 1e2 and 100.0."""
    return F.try_parse_json(F.to_json(value))


def find_violations(value: Column, schema: Schema) -> Column:
    """Validate a variant against ``schema`` and return an array of violations such as ``$.limit: maximum``.

    Raises ``ValueError`` if the schema has an unsupported keyword that is not a known annotation, or a
    recursive or external ``$ref``. ``multipleOf`` is evaluated as ``decimal(38, 18)``, falling back to
    floating point for numbers that overflow it.
    """
    return _find_violations_at(value, _expand_refs(schema, schema, ()), F.lit("$"))


def _expand_refs(schema: Schema, root: Schema, ref_stack: tuple[str, ...]) -> Schema:
    """Inline each ``$ref`` target into ``allOf``. ``ref_stack`` tracks references being expanded to detect cycles."""
    if isinstance(schema, bool):
        return schema
    if not isinstance(schema, Mapping):
        raise ValueError(
            f"A JSON Schema must be an object or a boolean, not {schema!r}."
        )
    expanded = {}
    for keyword, keyword_value in schema.items():
        if keyword in ASSERTIONS:
            expanded[keyword] = keyword_value
        elif keyword in SINGLE_SCHEMA_KEYWORDS:
            expanded[keyword] = _expand_refs(keyword_value, root, ref_stack)
        elif keyword in SCHEMA_LIST_KEYWORDS:
            expanded[keyword] = [
                _expand_refs(subschema, root, ref_stack) for subschema in keyword_value
            ]
        elif keyword in SCHEMA_MAP_KEYWORDS:
            expanded[keyword] = {
                name: _expand_refs(subschema, root, ref_stack)
                for name, subschema in keyword_value.items()
            }
        elif keyword != "$ref" and keyword not in ANNOTATIONS:
            raise ValueError(f"Unsupported JSON Schema keyword: {keyword}.")
    if "$ref" in schema:
        if (reference := schema["$ref"]) in ref_stack:
            raise ValueError(f"The reference {reference} is recursive.")
        target = _expand_refs(
            _resolve_ref(reference, root), root, (*ref_stack, reference)
        )
        expanded["allOf"] = [target, *expanded.get("allOf", ())]
    return expanded


def _resolve_ref(reference: str, root: Schema) -> Schema:
    node = {"#": root}
    try:
        for token in unquote(reference).split("/"):
            node = node[
                (
                    int(token)
                    if isinstance(node, list)
                    else token.replace("~1", "/").replace("~0", "~")
                )
            ]
    except (LookupError, TypeError, ValueError):
        raise ValueError(
            f"The reference {reference} points to nothing in its schema."
        ) from None
    return node


def _find_violations_at(value: Column, schema: Schema, path: Column) -> Column:
    if isinstance(schema, bool):
        schema = {} if schema else {"not": {}}
    direct_violations = [
        F.when(is_violated, _format_violation(path, keyword))
        for keyword, is_violated in _iter_keyword_checks(value, schema)
    ]
    nested_violations = (
        validate(value, schema, path)
        for validate in (_validate_subschemas, _validate_items, _validate_properties)
    )
    violation_arrays = [
        F.array(*direct_violations).cast("array<string>"),
        *(array for arrays in nested_violations for array in arrays),
    ]
    violations = F.when(
        value.isNotNull(),
        F.array_compact(F.flatten(F.array_compact(F.array(*violation_arrays)))),
    )
    return F.coalesce(violations, F.array())


def _iter_keyword_checks(value: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    """Yield each keyword that applies to the value as a whole, paired with its violation condition."""
    number, text, elements = (
        value.try_cast(data_type)
        for data_type in ("double", "string", "array<variant>")
    )
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~reduce(
            operator.or_,
            (_is_json_type(value, json_type) for json_type in allowed_types),
        )
    for keyword, choices in (
        ("enum", schema.get("enum")),
        ("const", [schema.get("const")]),
    ):
        if keyword in schema:
            yield keyword, ~_to_canonical_json(value).isin(
                [
                    _to_canonical_json(F.parse_json(F.lit(json.dumps(x))))
                    for x in choices
                ]
            )
    measures = {
        "number": number,
        "string": F.length(text),
        "array": F.array_size(elements),
        "object": F.array_size(F.map_keys(value.try_cast("map<string, variant>"))),
    }
    for keyword, (json_type, violates) in LIMITS.items():
        if keyword in schema:
            yield keyword, _is_json_type(value, json_type) & violates(
                measures[json_type], schema[keyword]
            )
    if "pattern" in schema:
        yield "pattern", _is_json_type(value, "string") & ~text.rlike(schema["pattern"])
    if divisor := schema.get("multipleOf"):
        decimal_remainder = value.try_cast("decimal(38, 18)") % F.lit(
            Decimal(str(divisor))
        )
        yield "multipleOf", _is_json_type(value, "number") & F.coalesce(
            decimal_remainder != 0, number % divisor != 0
        )
    if schema.get("uniqueItems"):
        yield "uniqueItems", F.array_size(
            F.array_distinct(F.transform(elements, _to_canonical_json))
        ) < measures["array"]
    if "contains" in schema:
        yield "contains", ~F.exists(
            elements, lambda element: _matches_schema(element, schema["contains"])
        )
    if "anyOf" in schema:
        yield "anyOf", ~reduce(
            operator.or_,
            (_matches_schema(value, subschema) for subschema in schema["anyOf"]),
            F.lit(False),
        )
    if "oneOf" in schema:
        yield "oneOf", sum(
            (
                _matches_schema(value, subschema).cast("int")
                for subschema in schema["oneOf"]
            ),
            F.lit(0),
        ) != 1
    if "not" in schema:
        yield "not", _matches_schema(value, schema["not"])


def _validate_subschemas(
    value: Column, schema: Schema, path: Column
) -> Iterator[Column]:
    """Yield violation arrays for the ``allOf`` and ``if``/``then``/``else`` subschemas."""
    for subschema in schema.get("allOf", ()):
        yield _find_violations_at(value, subschema, path)
    if "if" in schema:
        then_violations, else_violations = (
            _find_violations_at(value, schema.get(branch, True), path)
            for branch in ("then", "else")
        )
        yield F.when(_matches_schema(value, schema["if"]), then_violations).otherwise(
            else_violations
        )


def _validate_items(value: Column, schema: Schema, path: Column) -> Iterator[Column]:
    """Yield violation arrays for array elements. Each is null or empty if the value is not an array."""
    elements = value.try_cast("array<variant>")
    prefix_schemas = schema.get("prefixItems", ())

    def validate_remaining_item(element: Column, index: Column) -> Column:
        return _find_violations_at(
            F.when(index >= len(prefix_schemas), element),
            schema["items"],
            build_item_path(index),
        )

    def build_item_path(index: Column) -> Column:
        return F.format_string("%s[%d]", path, index)

    for index, subschema in enumerate(prefix_schemas):
        yield _find_violations_at(
            F.get(elements, index), subschema, build_item_path(F.lit(index))
        )
    if "items" in schema:
        yield F.flatten(F.transform(elements, validate_remaining_item))


def _validate_properties(
    value: Column, schema: Schema, path: Column
) -> Iterator[Column]:
    """Yield violation arrays for object properties. Each is null or empty if the value is not an object."""
    properties = value.try_cast("map<string, variant>")
    names = F.map_keys(properties)
    property_schemas = schema.get("properties", {})
    pattern_schemas = schema.get("patternProperties", {})

    def build_property_path(name: Column) -> Column:
        return F.concat(path, F.lit("."), name)

    def check_required(name: str, keyword: str) -> Column:
        return F.array(
            F.when(
                ~F.map_contains_key(properties, name),
                _format_violation(build_property_path(F.lit(name)), keyword),
            )
        )

    def validate_each(
        selected_names: Column, subschema: Schema, keyword: str
    ) -> Column:
        if subschema is False:
            return F.transform(
                selected_names,
                lambda name: _format_violation(build_property_path(name), keyword),
            )
        return F.flatten(
            F.transform(
                selected_names,
                lambda name: _find_violations_at(
                    properties[name], subschema, build_property_path(name)
                ),
            )
        )

    def is_undeclared(name: Column) -> Column:
        return ~reduce(
            operator.or_, map(name.rlike, pattern_schemas), name.isin(*property_schemas)
        )

    for name in schema.get("required", ()):
        yield check_required(name, "required")
    for trigger_name, required_names in schema.get("dependentRequired", {}).items():
        yield from (
            F.when(
                F.map_contains_key(properties, trigger_name),
                check_required(name, "dependentRequired"),
            )
            for name in required_names
        )
    for name, subschema in property_schemas.items():
        yield _find_violations_at(
            properties[name], subschema, build_property_path(F.lit(name))
        )
    for pattern, subschema in pattern_schemas.items():
        yield validate_each(
            F.filter(names, lambda name: name.rlike(pattern)),
            subschema,
            "patternProperties",
        )
    if schema.get("additionalProperties", True) is not True:
        yield validate_each(
            F.filter(names, is_undeclared),
            schema["additionalProperties"],
            "additionalProperties",
        )
    if "propertyNames" in schema:
        invalid_names = F.filter(
            names,
            lambda name: ~_matches_schema(
                name.cast("variant"), schema["propertyNames"]
            ),
        )
        yield validate_each(invalid_names, False, "propertyNames")


def _matches_schema(value: Column, schema: Schema) -> Column:
    return F.size(_find_violations_at(value, schema, F.lit(""))) == 0


def _format_violation(path: Column, keyword: str) -> Column:
    return F.concat(path, F.lit(f": {keyword}"))


def _to_canonical_json(value: Column) -> Column:
    return F.to_json(canonicalize(value))


def _is_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _is_json_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.left(F.to_json(value), F.lit(1)).isin(*FIRST_CHARACTERS[json_type])
