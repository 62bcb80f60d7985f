"""JSON Schema validation using only column expressions.

Checking a value against a schema produces child checks: for the value's members, and for the value
itself against combinator subschemas and ``$ref`` targets. Checks are expanded breadth-first within
the row, and their results are aggregated bottom-up. The expression therefore has a fixed size and
supports recursive schemas of any depth.

Keywords that are neither validated nor annotations are reported as unchecked.
"""

import json
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.canonical_json import JSON_STRING_PATTERN

VALIDATED_KEYWORDS = """type enum const minimum maximum exclusiveMinimum exclusiveMaximum minLength maxLength
    pattern minItems maxItems uniqueItems items prefixItems minProperties maxProperties properties
    required additionalProperties allOf anyOf oneOf not $ref""".split()

# Standard keywords that place no constraint on a value.
ANNOTATION_KEYWORDS = (
    """$comment $defs $id $schema contentEncoding contentMediaType default definitions
    deprecated description examples format readOnly title writeOnly""".split()
)

# Maps the first character of serialized JSON to its type. Anything else is a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"

# Spark cannot parse JSON nested deeper than this.
_MAX_NESTING = 1000

# ``parent`` is the parent check's index in the level above; ``role`` is the check's combinator.
_FAILURE_FIELDS = "parent: int, role: string, problems: array<string>"
_RESULT_FIELDS = f"{_FAILURE_FIELDS}, unchecked: array<string>, path: string, anyOf: int, oneOf: int, `not`: int"
_REQUIRED_ROLE = "allOf"


def violations(
    value: Column, schema: Column, invalid_patterns: Sequence[str] = ()
) -> Column:
    """Return ``<path>: <keyword>`` for each schema constraint that a value violates.

    ``value`` and ``schema`` are variants. Violations are followed by ``<path>: unchecked <keyword>``
    for each applicable keyword not in ``VALIDATED_KEYWORDS``, each external or circular ``$ref``,
    and each pattern in ``invalid_patterns``.
    """

    def expand_level(state: Column, _: Column) -> Column:
        checks = state["checks"]
        level = F.transform(
            checks, lambda check: _evaluate_check(check, schema, invalid_patterns)
        )
        children = F.transform(
            checks, lambda check, index: _child_checks(check, index, schema)
        )
        next_state = _make_state(
            F.concat(F.array(level), state["levels"]), F.flatten(children)
        )
        return F.when(F.array_size(checks) > 0, next_state).otherwise(state)

    def collect_errors(state: Column) -> Column:
        failures = F.aggregate(
            state["levels"],
            _empty_array(f"struct<{_FAILURE_FIELDS}>"),
            _collect_failures,
        )
        unevaluated = F.transform(
            state["checks"], lambda check: _format_error(check, "unchecked $ref")
        )
        unchecked = F.flatten(F.flatten(state["levels"])["unchecked"])
        return F.array_distinct(
            F.concat(F.flatten(failures["problems"]), unchecked, unevaluated)
        )

    root_check = _prepare_check(_make_check(value, schema, F.lit("$")), F.lit(0))
    initial_state = _make_state(
        _empty_array(f"array<struct<{_RESULT_FIELDS}>>"), F.array(root_check)
    )
    return F.aggregate(
        F.sequence(F.lit(1), _max_depth(value, schema)),
        initial_state,
        expand_level,
        collect_errors,
    )


def find_invalid_patterns(schemas_df: DataFrame, schema: Column) -> list[str]:
    """Return the schema patterns that are not valid regular expressions and would fail the job."""
    quoted_patterns = F.regexp_extract_all(
        F.to_json(schema), F.lit(f'"pattern":({JSON_STRING_PATTERN})')
    )
    compile_pattern = schemas_df.sparkSession._jvm.java.util.regex.Pattern.compile
    invalid = []
    for (text,) in (
        schemas_df.select(F.explode(quoted_patterns))
        .distinct()
        .coalesce(1)
        .toLocalIterator()
    ):
        try:
            compile_pattern(json.loads(text))
        except (IllegalArgumentException, Py4JJavaError):
            invalid.append(json.loads(text))
    return invalid


def _max_depth(value: Column, schema: Column) -> Column:
    """Bound the depth: a path visits each subschema once, or once per value level with ``$ref``."""
    schema_json = F.to_json(schema)
    nesting = F.least(
        F.regexp_count(F.to_json(value), F.lit(r"[\[{]")), F.lit(_MAX_NESTING)
    )
    visits = F.when(schema_json.contains('"$ref"'), nesting + 2).otherwise(1)
    return visits * (F.regexp_count(schema_json, F.lit(r"\{")) + 1)


def _make_check(
    value: Column,
    schema: Column,
    path: Column,
    role: str = _REQUIRED_ROLE,
    refs: Column | None = None,
) -> Column:
    """Build a check struct. ``refs`` lists the references already followed for this value."""
    refs = _empty_array("string") if refs is None else refs
    return _named_struct(
        value=value, schema=schema, path=path, role=F.lit(role), refs=refs
    )


def _prepare_check(check: Column, parent_index: Column) -> Column:
    """Unpack a check's value and schema once so that all keywords can reuse the result."""
    return _named_struct(
        **{name: check[name] for name in ("value", "schema", "path", "role", "refs")},
        parent=parent_index,
        text=F.to_json(check["value"]),
        members=_try_cast_variant(check["value"], _OBJECT),
        elements=_try_cast_variant(check["value"], _ARRAY),
        rules=_try_cast_variant(check["schema"], _OBJECT),
    )


def _evaluate_check(
    check: Column, root_schema: Column, invalid_patterns: Sequence[str]
) -> Column:
    """Evaluate the keywords that need no child checks."""
    keywords = F.coalesce(F.map_keys(check["rules"]), _empty_array("string"))
    is_invalid_pattern = _get_keyword(check, "pattern", "string").isin(
        *invalid_patterns
    )
    unsupported = {
        "pattern": is_invalid_pattern,
        "$ref": F.isnull(_resolve_ref(check, root_schema)),
        "items": F.isnotnull(_get_keyword(check, "items", _ARRAY)),
    }

    def is_unchecked(keyword: Column) -> Column:
        return ~keyword.isin(*VALIDATED_KEYWORDS, *ANNOTATION_KEYWORDS) | _case_when(
            keyword, unsupported
        )

    violated = F.filter(
        keywords,
        lambda keyword: _case_when(
            keyword, _keyword_violations(check, is_invalid_pattern)
        ),
    )
    required = _get_keyword(check, "required", "array<string>")
    missing = F.array_except(required, F.map_keys(check["members"]))
    is_false_schema = F.isnull(check["rules"]) & (F.to_json(check["schema"]) == "false")
    errors = _concat_arrays(
        F.when(is_false_schema, F.array(_format_error(check, "not allowed"))),
        F.transform(violated, lambda keyword: _format_error(check, keyword)),
        F.transform(
            missing,
            lambda name: F.format_string("%s.%s: required", check["path"], name),
        ),
    )
    unchecked = F.filter(keywords, is_unchecked)
    prefix = _format_error(check, "unchecked ")
    return _named_struct(
        parent=check["parent"],
        role=check["role"],
        problems=errors,
        unchecked=F.transform(unchecked, lambda keyword: F.concat(prefix, keyword)),
        path=check["path"],
        **{
            role: F.array_size(_subschemas(check, role))
            for role in ("anyOf", "oneOf", "not")
        },
    )


def _keyword_violations(check: Column, is_invalid_pattern: Column) -> dict[str, Column]:
    """Map each keyword to whether the value violates it, or null if it applies to another type."""
    value, text = check["value"], check["text"]
    json_type = _case_when(F.left(text, F.lit(1)), _TYPE_BY_FIRST_CHAR).otherwise(
        "number"
    )
    number = F.when(json_type == "number", _try_cast_variant(value, "double"))
    string = F.when(json_type == "string", _try_cast_variant(value, "string"))
    single_type, pattern = (
        _get_keyword(check, keyword, "string") for keyword in ("type", "pattern")
    )
    allowed_types = F.coalesce(
        _get_keyword(check, "type", "array<string>"), F.array(single_type)
    )
    items = _to_json_strings(check["elements"])
    conditions = {
        "type": ~F.exists(
            allowed_types,
            lambda t: (t == json_type) | (t == "integer") & (number % 1).eqNullSafe(0),
        ),
        "enum": ~F.array_contains(
            _to_json_strings(_get_keyword(check, "enum", _ARRAY)), text
        ),
        "const": F.to_json(_get_keyword(check, "const")) != text,
        "minimum": number < _get_keyword(check, "minimum", "double"),
        "maximum": number > _get_keyword(check, "maximum", "double"),
        "exclusiveMinimum": number <= _exclusive_bound(check, "minimum"),
        "exclusiveMaximum": number >= _exclusive_bound(check, "maximum"),
        "pattern": F.when(~is_invalid_pattern, ~F.regexp_like(string, pattern)),
        "uniqueItems": _get_keyword(check, "uniqueItems", "boolean")
        & (F.array_distinct(items) != items),
    }
    sizes = {
        "Length": F.length(string),
        "Items": F.array_size(check["elements"]),
        "Properties": F.array_size(F.map_keys(check["members"])),
    }
    for name, size in sizes.items():
        conditions[f"min{name}"] = size < _get_keyword(check, f"min{name}", "double")
        conditions[f"max{name}"] = size > _get_keyword(check, f"max{name}", "double")
    return conditions


def _exclusive_bound(check: Column, keyword: str) -> Column:
    """Return the exclusive bound. Older drafts use ``true`` and put it in minimum or maximum."""
    raw_bound = F.to_json(_get_keyword(check, f"exclusive{keyword.title()}"))
    return F.when(
        raw_bound == "true", _get_keyword(check, keyword, "double")
    ).otherwise(raw_bound.try_cast("double"))


def _child_checks(check: Column, parent_index: Column, root_schema: Column) -> Column:
    value = check["value"]
    path = check["path"]
    refs = check["refs"]

    def make_property_check(entry: Column) -> Column:
        declared = F.try_element_at(
            _get_keyword(check, "properties", _OBJECT), entry["key"]
        )
        has_no_patterns = F.isnull(_get_keyword(check, "patternProperties"))
        schema = F.coalesce(
            declared,
            F.when(has_no_patterns, _get_keyword(check, "additionalProperties")),
        )
        return _make_check(
            entry["value"], schema, F.concat(path, F.lit("."), entry["key"])
        )

    def make_item_check(item: Column, index: Column) -> Column:
        declared = F.get(_get_keyword(check, "prefixItems", _ARRAY), index)
        schema = F.coalesce(declared, _get_keyword(check, "items"))
        return _make_check(
            item, schema, F.concat(path, F.lit("["), index.cast("string"), F.lit("]"))
        )

    def make_combinator_checks(role: str) -> Column:
        return F.transform(
            _subschemas(check, role),
            lambda subschema: _make_check(value, subschema, path, role, refs),
        )

    visited_refs = F.array_append(refs, _get_keyword(check, "$ref", "string"))
    children = _concat_arrays(
        F.array(
            _make_check(
                value, _resolve_ref(check, root_schema), path, refs=visited_refs
            )
        ),
        *map(make_combinator_checks, (_REQUIRED_ROLE, "anyOf", "oneOf", "not")),
        F.transform(F.map_entries(check["members"]), make_property_check),
        F.transform(check["elements"], make_item_check),
    )
    with_schema = F.filter(children, lambda child: child["schema"].isNotNull())
    return F.transform(with_schema, lambda child: _prepare_check(child, parent_index))


def _collect_failures(below: Column, level: Column) -> Column:
    """Return a level's failed checks, given the failures from the level below."""

    def merge_child_failures(result: Column, index: Column) -> Column:
        def get_failures(role: str) -> Column:
            return F.filter(
                below,
                lambda child: (child["parent"] == index) & (child["role"] == role),
            )

        def validate_combinator(
            role: str, is_violated: Callable[[Column], Column]
        ) -> Column:
            num_passed = result[role] - F.array_size(get_failures(role))
            return F.when(is_violated(num_passed), F.array(_format_error(result, role)))

        errors = _concat_arrays(
            result["problems"],
            validate_combinator("anyOf", lambda num_passed: num_passed == 0),
            validate_combinator("oneOf", lambda num_passed: num_passed != 1),
            validate_combinator("not", lambda num_passed: num_passed == 1),
            F.flatten(get_failures(_REQUIRED_ROLE)["problems"]),
        )
        return _named_struct(
            parent=result["parent"], role=result["role"], problems=errors
        )

    return F.filter(
        F.transform(level, merge_child_failures),
        lambda check: F.array_size(check["problems"]) > 0,
    )


def _resolve_ref(check: Column, root_schema: Column) -> Column:
    """Return the subschema that ``$ref`` points to, or null if it was already followed."""

    def resolve_segment(node: Column, segment: Column) -> Column:
        key = F.replace(
            F.replace(segment, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        element = F.get(_try_cast_variant(node, _ARRAY), segment.try_cast("int"))
        return F.coalesce(
            F.try_element_at(_try_cast_variant(node, _OBJECT), key), element
        )

    ref = _get_keyword(check, "$ref", "string")
    segments = F.regexp_extract_all(F.try_url_decode(ref), F.lit("/([^/]*)"))
    should_follow = ref.rlike("^#(/|$)") & ~F.array_contains(check["refs"], ref)
    return F.when(should_follow, F.aggregate(segments, root_schema, resolve_segment))


def _subschemas(check: Column, role: str) -> Column:
    if role == "not":
        return F.when(
            F.isnotnull(_get_keyword(check, role)), F.array(_get_keyword(check, role))
        )
    return _get_keyword(check, role, _ARRAY)


def _get_keyword(check: Column, keyword: str, spark_type: str | None = None) -> Column:
    rule = F.try_element_at(check["rules"], F.lit(keyword))
    return _try_cast_variant(rule, spark_type) if spark_type else rule


def _try_cast_variant(variant: Column, spark_type: str) -> Column:
    return F.try_variant_get(variant, "$", spark_type)


def _to_json_strings(variants: Column) -> Column:
    return F.transform(variants, lambda variant: F.to_json(variant))


def _case_when(key: Column, cases: dict[str, object]) -> Column:
    (first_name, value), *remaining = cases.items()
    case_expr = F.when(key == first_name, value)
    for name, value in remaining:
        case_expr = case_expr.when(key == name, value)
    return case_expr


def _format_error(check: Column, message: Column | str) -> Column:
    return F.concat(check["path"], F.lit(": "), F.lit(message))


def _concat_arrays(*arrays: Column) -> Column:
    return F.flatten(F.array_compact(F.array(*arrays)))


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _make_state(levels: Column, checks: Column) -> Column:
    return _named_struct(levels=levels, checks=checks)


def _empty_array(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")
